"""Token ids of whole texts, by a public tokenizer file.

The tokenizer of ``word_bpe_49k.json`` never joins characters across white
space, nor a letter with a mark such as a full stop, so the ids of a piece
between such places don't depend on where it stands. Each distinct piece of a
batch is looked up once and its ids are copied to all its places. Each worker
remembers the pieces it has met lately, and the tokenizer encodes only new
ones. A piece of plain letters skips the normaliser, which would only lower
its case.
"""

from __future__ import annotations

import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer, pre_tokenizers

from groundsweep.llm import textarrays as ta

TOKENIZER_FILE = "word_bpe_49k.json"
END_ID = 2
REMEMBERED_PIECES = 450_000
LONGEST_REMEMBERED = 48
BYTES_AT_ONCE = 8 << 20

#: Letters whose lower case is the same letter in every library.
PLAIN = re.compile(r"[A-Za-zÀ-ÖØ-öø-ÿ]+")

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_LETTER = (_FOLD >= 97) & (_FOLD <= 122)
#: Marks that are always tokens apart from letters beside them. An apostrophe is not: it may begin a contraction.
_MARK = np.isin(np.arange(256), list(b".,;:!?%&$*#"))


def default_tokenizer() -> str:
    """The tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def _byte_letters() -> dict[int, str]:
    """Byte-level vocabularies write each byte as one printable character; this maps those of Latin letters."""
    pairs = {}
    for code in range(0xC0, 0x100):
        spelled = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False).pre_tokenize_str(chr(code))
        pairs[code] = spelled[0][0]
    return pairs


def _pieces(part: ta.Slice) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The pieces of a slice that are encoded alone, without white space, and where each text's begin."""
    letter, mark, space = _LETTER[part.data], _MARK[part.data], ta.SPACE[part.data]
    cut = np.zeros(len(part.data) + 1, bool)
    cut[1:-1] = (letter[:-1] & mark[1:]) | (mark[:-1] & letter[1:])
    cut[1:] |= space
    cut[part.offsets] = True
    solid = ~space
    start, data = np.flatnonzero(cut[:-1][solid]), part.data[solid]
    if not ((data[:-1] == ord("<")) & (data[1:] == ord("|"))).any():  # the case of a special token's name counts
        data = _FOLD[data]
    first = np.searchsorted(start, part.offsets - np.searchsorted(np.flatnonzero(space), part.offsets))
    bounds = np.append(start, len(data)).astype(np.int32)
    pieces = pa.StringArray.from_buffers(len(start), pa.py_buffer(bounds), pa.py_buffer(data))
    return pieces.dictionary_encode(), first


class ChunkEncoder:
    """Encodes texts to little-endian unsigned 32-bit ids, with a bounded memory of pieces."""

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_file(path)
        self.letters_only = Tokenizer(self.tokenizer.model)
        self.byte_letters = _byte_letters()
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def _ids(self, tokenizer: Tokenizer, parts: list[str]) -> Iterator[bytes]:
        encoded = tokenizer.encode(parts, is_pretokenized=True, add_special_tokens=False)
        ids = np.array(encoded.ids, "<u4").tobytes()
        cuts = (4 * np.searchsorted(np.array(encoded.word_ids, np.int64), np.arange(len(parts) + 1))).tolist()
        return (ids[a:b] for a, b in zip(cuts, cuts[1:]))

    def _learn(self, pieces: list[str]) -> dict[str, bytes]:
        found = {piece: self.older[piece] for piece in pieces if piece in self.older}
        words, others = {}, []
        for piece in pieces:
            if piece not in found:
                if PLAIN.fullmatch(piece):
                    word = piece.lower()
                    words[piece] = word if word.isascii() else word.translate(self.byte_letters)
                else:
                    others.append(piece)
        if words:
            found.update(zip(words, self._ids(self.letters_only, list(words.values()))))
        if others:
            found.update(zip(others, self._ids(self.tokenizer, others)))
        return found

    def encode(self, texts: pa.Array | list[str | None]) -> Iterator[bytes]:
        """The ids of each text; a null counts as an empty text."""
        for part in ta.slices(pa.array(texts, pa.large_string()) if isinstance(texts, list) else texts, BYTES_AT_ONCE):
            coded, first = _pieces(part)
            pieces = coded.dictionary.to_pylist()
            ids = list(map(self.known.get, pieces))
            if missing := [k for k, found in enumerate(ids) if found is None]:
                new = self._learn([pieces[k] for k in missing])
                for k in missing:
                    ids[k] = new[pieces[k]]
                if len(self.known) + len(new) > REMEMBERED_PIECES:
                    self.known, self.older = {}, self.known
                self.known.update((piece, found) for piece, found in new.items() if len(piece) <= LONGEST_REMEMBERED)
            # Copy the ids of every piece to its places: where they lie in the list of distinct pieces, less where they go.
            size = np.fromiter(map(len, ids), np.int64, len(ids)) // 4
            code = coded.indices.to_numpy()
            ends = np.concatenate([[0], np.cumsum(size[code])])
            source = np.repeat((np.cumsum(size) - size)[code] - ends[:-1], size[code])
            source += np.arange(len(source))
            data = np.frombuffer(b"".join(ids), "<u4")[source].tobytes()
            bounds = (4 * ends[first]).tolist()
            yield from (data[a:b] for a, b in zip(bounds, bounds[1:]))


@lru_cache(maxsize=2)
def encoder(path: str) -> ChunkEncoder:
    """This worker's encoder for a tokenizer file."""
    return ChunkEncoder(path)
