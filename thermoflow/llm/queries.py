"""Each operator applied to its stored table, with production parameters."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermoflow.llm.chat_format import format_chats, read_back
from thermoflow.llm.context_tree import score_texts
from thermoflow.llm.exact_dedup import exact_groups
from thermoflow.llm.jaccard_join import near_duplicates
from thermoflow.llm.packing import pack
from thermoflow.llm.piece_codec import encode_texts
from thermoflow.llm.quality_rules import judge
from thermoflow.llm.ranked_search import search
from thermoflow.llm.site_text import main_text
from thermoflow.llm.substring_dedup import remove_repeats
from thermoflow.llm.toxicity import score_toxicity
from thermoflow.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    """A vocabulary file in the folder that ``TOKENIZER_DIR`` names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def exact_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, which one of its text stays."""
    return exact_groups(read_table(spark, tables_dir, "documents"))


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each tokenised document stands in sequences of 1024 tokens."""
    pieces = pack(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def language_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its log10 probability by the context tree and by word counts, both learned from six sevenths of the ids."""
    held_out = "coalesce(crc32(cast(cast({} AS string) AS binary)) % 7 = 2, false)"
    scored = score_texts(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), f"NOT {held_out.format('doc_id')}")
    return scored.select("row.doc_id", F.expr(held_out.format("row.doc_id")).alias("held_out"),
                         "n_tokens", "n_known", "train_tokens", "base_score", "score")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how likely it is toxic, learned from labels of four fifths of the ids."""
    held_out = "coalesce(crc32(cast(cast({} AS string) AS binary)) % 5 = 0, false)"
    labels = read_table(spark, tables_dir, "labels", ["doc_id", "toxic"]).where(f"NOT {held_out.format('doc_id')}")
    scored = score_toxicity(read_table(spark, tables_dir, "documents", ["doc_id", "text"]), labels)
    return scored.select("row.doc_id", F.expr(held_out.format("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Per conversation of ``turns`` (``conv_id, turn, role, text``), digests of what reads back from its formatted text."""
    joined = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read_back(format_chats(turns)).select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(joined, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def quality_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, its measures and whether the learned rules keep it."""
    docs = read_table(spark, tables_dir, "documents", ["doc_id", "text"])
    judged = judge(docs, read_table(spark, tables_dir, "labels", ["doc_id", "quality"]))
    return judged.select("row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "rule")


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, digests of its piece ids and of the text that they decode to."""
    coded = encode_texts(read_table(spark, tables_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per web page, its main text."""
    found = main_text(read_table(spark, tables_dir, "pages", ["page_id", "url", "html"]))
    return found.select("row.page_id", "row.url", "text", F.length("text").cast("long").alias("n_chars"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, the component of documents that share 85 per cent of their four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), percent=85, size=4).drop("key")


def repeated_passages_removed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what stays when passages of 35 words and more that occur twice are removed."""
    cut = remove_repeats(read_table(spark, tables_dir, "documents", ["doc_id", "text"]))
    return cut.select("row.doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per benchmark item, the 50 documents that its terms score highest."""
    found = search(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark", ["item_id", "text"]))
    return found.select("query.item_id", "rank", F.col("id").alias("doc_id"), "score")


#: DuckDB statement of ``ranked_documents``: every document scored for every item.
RANKED_DOCUMENTS_SQL = r"""
WITH words AS (
  SELECT doc_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM documents),
counts AS (SELECT doc_id, term, count(*) AS tf FROM words GROUP BY ALL),
lengths AS (SELECT doc_id, sum(tf)::BIGINT AS n FROM counts GROUP BY doc_id),
totals AS (SELECT count(*) AS docs, sum(n)::BIGINT AS terms FROM lengths),
asked AS (SELECT DISTINCT item_id, unnest(regexp_extract_all(translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
    '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term FROM benchmark),
weights AS (SELECT term, floor(1000 * ln((2 * any_value(docs) + 2) / (2 * count(*) + 1)))::BIGINT AS w FROM counts, totals GROUP BY term),
scores AS (
  SELECT item_id, doc_id, sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * n * docs) // terms))))::BIGINT AS score
  FROM asked JOIN counts USING (term) JOIN weights USING (term) JOIN lengths USING (doc_id), totals GROUP BY item_id, doc_id)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id)::INTEGER AS rank, doc_id, score
FROM scores WHERE score > 0 QUALIFY rank <= 50
"""
