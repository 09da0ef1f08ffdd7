"""Complete jobs over a folder of corpus tables: each runs one operator on its whole table and returns a compact result."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from groundsweep.llm import (
    collocations,
    decontamination,
    fill_in_middle,
    language_id,
    near_duplicates,
    packing,
    personal_data,
    quality_rules,
    secret_scan,
    similarity_join,
    token_files,
    toxicity,
)
from groundsweep.llm.tokens import default_tokenizer
from groundsweep.sources.tables import read_table, stored


def held_out(doc_id: str, parts: int, part: int) -> Column:
    """Whether a document is kept out of training: one of ``parts`` equal parts by a checksum of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % parts == part, F.lit(False))


def document_quality(spark: SparkSession, tables: str) -> DataFrame:
    """Measures of every document and whether it passes the fixed and the adaptive rules."""
    docs = read_table(spark, tables, "documents").select("doc_id", "lang", "source", "text")
    measured = stored(quality_rules.with_measures(docs).drop("text"), "quality_rules")
    judged = quality_rules.judge(measured, quality_rules.adaptive_limits(measured))
    return judged.select("doc_id", "measures.n_words", "measures.word_chars", "measures.n_symbols",
                         "measures.n_dup_lines", "measures.n_repeat_words", "base_failed", "kept")


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """The language of every document, by a filter learned from the documents that aren't held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text", "lang").withColumn(
        "held_out", held_out("doc_id", 4, 2))
    known = language_id.learn_languages(docs.where("NOT held_out AND doc_id IS NOT NULL"))
    return language_id.with_language(docs.drop("lang"), known)


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Every document that holds a benchmark passage, with the passage and its place."""
    return decontamination.benchmark_matches(read_table(spark, tables, "documents"), read_table(spark, tables, "benchmark"))


def near_duplicates_report(spark: SparkSession, tables: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = near_duplicates.near_duplicate_groups(read_table(spark, tables, "documents"))
    return found.select("doc_id", "n_shingles", "component_id", "kept")


def document_toxicity(spark: SparkSession, tables: str) -> DataFrame:
    """A toxicity score of every document, learned from the labelled documents that aren't held out."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text").withColumn("held_out", held_out("doc_id", 5, 0))
    labels = read_table(spark, tables, "labels").where(~held_out("doc_id", 5, 0))
    model = toxicity.LetterModel(toxicity.letter_counts(docs))
    known = toxicity.learn_evidence(toxicity.training_documents(docs, labels), model)
    scored = toxicity.with_toxicity(docs, model, known)
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _joined_spans(spans: str, where: str = "true") -> Column:
    """Spans as text, ``kind:start:end`` separated by commas."""
    return F.expr(f"array_join(transform(filter({spans}, s -> {where}), s -> concat_ws(':', s.kind, s.start, s.end)), ',')")


def _count(spans: str, kind: str, where: str = "true") -> Column:
    return F.expr(f"CAST(size(filter({spans}, s -> s.kind = '{kind}' AND {where})) AS BIGINT)").alias(f"n_{kind}")


def document_personal_data(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and spans of personal data in every document; the counts and the checksum cover plain findings."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = personal_data.with_personal_data(docs)
    return found.select("doc_id", *[_count("spans", kind, "NOT s.disguised") for kind in personal_data.KINDS],
                        F.sha2(_joined_spans("spans", "NOT s.disguised"), 256).alias("base_sha256"),
                        _joined_spans("spans").alias("spans"))


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Counts and spans of secrets in every document; the counts and the checksum cover known forms."""
    docs = read_table(spark, tables, "documents").select("doc_id", "text")
    found = secret_scan.with_secrets(docs, secret_scan.common_identifiers(docs))
    return found.select("doc_id", *[_count("secrets", kind) for kind in secret_scan.KINDS],
                        F.sha2(_joined_spans("secrets", "s.kind <> 'novel'"), 256).alias("base_sha256"),
                        _joined_spans("secrets").alias("spans"))


def document_token_files(spark: SparkSession, tables: str) -> DataFrame:
    """Write the token ids of all documents to binary files and report on each document as read back from them."""
    manifest = token_files.write_token_files(read_table(spark, tables, "documents"), default_tokenizer())
    return token_files.read_token_files(manifest).select(
        "doc_id", "start", F.expr("CAST(octet_length(ids) / 4 AS BIGINT)").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def packed_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Every document's pieces and their places in training sequences."""
    return packing.packed(packing.token_pieces(read_table(spark, tables, "documents"), default_tokenizer()))


def fill_in_middle_texts(spark: SparkSession, tables: str) -> DataFrame:
    """How every document was rearranged for fill-in-the-middle training, with checksums of the result and of the text restored from it."""
    made = fill_in_middle.with_fill_in_middle(read_table(spark, tables, "documents").select("doc_id", "text"))
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2(F.encode("output", "UTF-8"), 256).alias("output_sha256"),
                       F.sha2(F.encode(fill_in_middle.restored(), "UTF-8"), 256).alias("restored_sha256"))


def language_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The best-scoring phrases of each language of the documents."""
    return collocations.collocations(read_table(spark, tables, "documents"))


def similar_documents(spark: SparkSession, tables: str) -> DataFrame:
    """The group of similar documents that every document belongs to, by an exact join."""
    return similarity_join.similar_groups(read_table(spark, tables, "documents"))
