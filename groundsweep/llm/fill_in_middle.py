"""Fill-in-the-middle training texts: documents cut into prefix, middle and suffix and put in a new order.

A text is cut into lines, each with its line feed. Two cuts, drawn from a
checksum of the document's id, part the lines into prefix, middle and suffix.
``psm`` is written as ``<P>`` prefix ``<S>`` suffix ``<M>`` middle, ``spm`` as
``<S>`` suffix ``<P>`` prefix ``<M>`` middle. A model then learns to write the
middle last, knowing both sides.

The work is one pass of Arrow kernels over whole columns: texts are split into
lists of lines, the lists are flattened beside the number of their text, each
line gets its place and from it its role, the lines of a role are joined again
per text, and the pieces are joined in their new order. Memory is a few times
the text of one batch, which is cut at about ``BATCH_BYTES``.

Texts that are null, empty or hold one of the marks stay ``plain``. Equal ids
are cut at the same shares of their lines; a null id counts as an empty one.
Input columns of the same names as the new ones are replaced.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
SEED = 7
#: Of 100 documents, how many are cut, and how many of those begin with the suffix.
CUT_PERCENT = 100
SPM_PERCENT = 50
BATCH_BYTES = 16 << 20

NEW = {"n": "long", "form": "string", "prefix_chars": "long", "middle_chars": "long", "output": "string"}


def _draws(doc_id: pa.Array) -> list[pa.Array]:
    """Four numbers of 32 bits for each document, from the leading hex digits that Spark has put in ``doc_id``."""
    values = []
    for k in range(4):
        total = pa.scalar(0, pa.int64())
        for digit in range(8 * k, 8 * k + 8):
            place = pc.index_in(pc.utf8_slice_codeunits(doc_id, digit, digit + 1), pa.array(list("0123456789abcdef")))
            total = pc.add(pc.multiply(total, 16), place.cast(pa.int64()))
        values.append(total)
    return values


def _remainder(value: pa.Array, by: pa.Array | int) -> pa.Array:
    return pc.subtract(value, pc.multiply(pc.divide(value, by), by))


def _lines(texts: pa.Array) -> pa.LargeListArray:
    """Each text as the list of its lines, line feeds included."""
    pieces = pc.split_pattern(texts, "\n")
    parents, flat = pc.list_parent_indices(pieces), pc.list_flatten(pieces)
    # Every piece but the last of its text was followed by a line feed; an empty last piece is no line.
    last = pc.fill_null(pc.not_equal(parents, pa.concat_arrays([parents[1:], pa.nulls(min(len(parents), 1), parents.type)])), True)
    flat = pc.binary_join_element_wise(flat, pc.if_else(last, pa.scalar("", flat.type), pa.scalar("\n", flat.type)), pa.scalar("", flat.type))
    keep = pc.or_(pc.invert(last), pc.not_equal(flat, ""))
    return _lists(flat.filter(keep), parents.filter(keep), len(texts))


def _lists(values: pa.Array, parents: pa.Array, n: int) -> pa.LargeListArray:
    """Lists of values by the number of their text, in ascending order; texts without values get an empty list."""
    counted = parents.value_counts()
    sizes = pc.fill_null(counted.field("counts").take(pc.index_in(pa.array(range(n), parents.type), counted.field("values"))), 0)
    ends = pc.cumulative_sum(sizes.cast(pa.int64()))
    return pa.LargeListArray.from_arrays(pa.concat_arrays([pa.array([0], pa.int64()), ends]), values)


def rearranged(texts: pa.Array, digits: pa.Array) -> list[pa.Array]:
    """The columns ``NEW`` for texts and the hex digits drawn for them."""
    texts = pc.fill_null(texts.cast(pa.large_string()), "")
    lines = _lines(texts)
    n = pc.list_value_length(lines)
    h1, h2, h3, h4 = _draws(digits)
    one, two = _remainder(h1, pc.add(n, 1)), _remainder(h2, pc.add(n, 1))
    first, second = pc.min_element_wise(one, two), pc.max_element_wise(one, two)

    parents, flat = pc.list_parent_indices(lines), pc.list_flatten(lines)
    ordinal = pc.subtract(pa.array(range(len(flat)), pa.int64()), lines.offsets.take(parents))
    in_prefix, in_suffix = pc.less(ordinal, first.take(parents)), pc.greater_equal(ordinal, second.take(parents))

    def joined(role: pa.Array) -> pa.Array:
        return pc.binary_join(_lists(flat.filter(role), parents.filter(role), len(texts)), pa.scalar("", pa.large_string()))

    prefix, suffix, middle = joined(in_prefix), joined(in_suffix), joined(pc.invert(pc.or_(in_prefix, in_suffix)))
    plain = pc.or_(pc.equal(texts, ""), pc.greater_equal(_remainder(h3, 100), CUT_PERCENT))
    for mark in (PREFIX, SUFFIX, MIDDLE):
        plain = pc.or_(plain, pc.match_substring(texts, mark))
    form = pc.if_else(plain, PLAIN, pc.if_else(pc.less(_remainder(h4, 100), SPM_PERCENT), SPM, PSM))

    def marked(*parts: str | pa.Array) -> pa.Array:
        return pc.binary_join_element_wise(*[pa.scalar(p, pa.large_string()) if isinstance(p, str) else p for p in parts],
                                           pa.scalar("", pa.large_string()))

    output = pc.if_else(plain, texts, pc.if_else(pc.equal(form, SPM), marked(SUFFIX, suffix, PREFIX, prefix, MIDDLE, middle),
                                                 marked(PREFIX, prefix, SUFFIX, suffix, MIDDLE, middle)))
    sizes = [pc.if_else(plain, pa.scalar(None, pa.int64()), pc.utf8_length(part).cast(pa.int64())) for part in (prefix, middle)]
    return [n.cast(pa.int64()), form, *sizes, output.cast(pa.string())]


def with_fill_in_middle(docs: DataFrame, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """Replace the text by ``output`` and say how it was made; other columns stay."""
    docs = docs.drop(*[c for c in NEW if c not in (doc_id, text)])
    docs = docs.withColumn("__digits", F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col(doc_id).cast("string"), F.lit(""))), 256))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            size = max(1, int(batch.num_rows * BATCH_BYTES / max(batch.nbytes, 1)))
            for at in range(0, batch.num_rows, size):
                some = batch.slice(at, size)
                rows = some.drop_columns([text, "__digits"])
                yield pa.RecordBatch.from_arrays([*rows.columns, *rearranged(some.column(text), some.column("__digits"))],
                                                 [*rows.schema.names, *NEW])

    others = [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name not in (text, "__digits")]
    return docs.mapInArrow(run, ", ".join([*others, *[f"{name} {kind}" for name, kind in NEW.items()]]))


def restored(output: str = "output", form: str = "form") -> Column:
    """The text that an output was made from."""
    order = {PSM: (PREFIX, SUFFIX), SPM: (SUFFIX, PREFIX)}
    found = F.when(F.col(form) == PLAIN, F.col(output))
    for name, (a, b) in order.items():
        # The text holds no mark of its own, so each occurs once.
        first = F.substring_index(F.substring(F.col(output), F.lit(len(a) + 1), F.length(output)), b, 1)
        second = F.substring_index(F.substring_index(F.col(output), b, -1), MIDDLE, 1)
        prefix, suffix = (first, second) if name == PSM else (second, first)
        found = found.when(F.col(form) == name, F.concat(prefix, F.substring_index(F.col(output), MIDDLE, -1), suffix))
    return found
