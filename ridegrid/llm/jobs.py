"""The operators applied to the tables of a folder (``<folder>/<name>.parquet``)."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ridegrid.llm import (chat, decontaminate, divergence, extract, line_dedup, mixing, packing, quality, resampling,
                          secret_scan, sharding, simhash, toxicity)
from ridegrid.llm.batches import map_slices
from ridegrid.session import new_work_dir
from ridegrid.sources.tables import table_path

TOXIC_FROM = 0.5
SHARDS = 40


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))


def held_out() -> Column:
    """A fifth of all documents, by id, that no model is fitted to."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 5 == 0, F.lit(False))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, from a model that never saw the held-out fifth."""
    docs = read(spark, folder, "documents").select("doc_id", "text")
    model = toxicity.learn(docs, read(spark, folder, "labels").filter(~held_out()))
    return (docs.select("doc_id", held_out().alias("held_out"), toxicity.toxicity(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= TOXIC_FROM).cast("int")))


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Digests of what reads back from the formatted conversations, to compare with their source.

    ``conversations`` has one finished message a row: conv_id, turn, role and text.
    """
    events = conversations.select("conv_id", F.col("turn").alias("seq"), F.lit("message").alias("kind"),
                                  "role", "text", F.lit(None).cast("int").alias("target"))

    def digests(ids, texts, losses):
        for conv_id, text, loss in zip(ids, texts, losses):
            turns = chat.read_back(text)
            trained = "".join(chat.unescape(text[s["start"]:s["end"]]) for s in loss)
            yield (conv_id, len(turns), _sha256("".join(f"{role}\n{said}\n" for role, said in turns)),
                   len(trained), _sha256(trained), len(text))

    return map_slices(chat.format_conversations(events), digests,
                      "conv_id bigint, n_turns bigint, turns_sha256 string, loss_chars bigint, "
                      "loss_sha256 string, formatted_chars bigint")


def _sha256(text: str) -> str:
    return hashlib.sha256(text.encode("utf-8", "replace")).hexdigest()


def sharded_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A uniformly random shard and slot for every document, with equal row counts."""
    docs = read(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 16).cast("bigint").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"))
    return sharding.shuffle_to_shards(docs, SHARDS).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int").alias("shard"),
        F.col("slot").cast("bigint").alias("slot"), F.lit(None).cast("int").alias("grown_shard"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, folder, "documents"), shingle_words=3, max_bits=3)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page."""
    return extract.extract_pages(read(spark, folder, "pages")).withColumn(
        "n_chars", F.length("text").cast("bigint"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold benchmark items, with the share of each item they hold."""
    return decontaminate.contained_items(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics and quality verdict of every document."""
    return quality.judge_quality(read(spark, folder, "documents"), read(spark, folder, "labels")).select(
        "doc_id", *quality.COUNTS, "base_failed", "kept", "rule")


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document holds secrets, with counts and a digest of the known forms."""
    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    known = F.filter("spans", lambda s: s["kind"] != "random")
    return secret_scan.scan(read(spark, folder, "documents")).select(
        "doc_id", *map(count, secret_scan.KNOWN_FORMS),
        F.sha2(listed(known).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def packed_pieces(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every tokenised document lies in the packed sequences."""
    file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return packing.pack(read(spark, folder, "documents"), file).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that an earlier one has."""
    return line_dedup.drop_repeated_lines(read(spark, folder, "documents")).select("doc_id", "text", "lines_dropped")


def target_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How much every document looks like the benchmark, and the rank of the tenth drawn for that."""
    scored = resampling.importance_scores(read(spark, folder, "documents").select("doc_id", "text"),
                                          read(spark, folder, "benchmark"))
    return resampling.rank_highest(scored.drop("text"), 10, F.col("n_words") >= 20).select(
        "doc_id", "n_features", "weight", "score", "rank")


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document a mix of all sources takes, and for which shards."""
    path = new_work_dir(spark, "sizes")
    size = F.coalesce(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")
    read(spark, folder, "documents").select(
        "doc_id", "source", size.alias("size"), F.monotonically_increasing_id().alias("row")).write.parquet(path)
    docs = spark.read.parquet(path)
    targets = mixing.source_targets(docs)
    columns = ["row", "doc_id", "source", "size", "words_taken", "shard"]
    none = {"words_taken": F.lit(0).cast("bigint"), "shard": F.lit(None).cast("int")}
    taken = (mixing.mix_sources(docs, targets).select(*columns).union(docs.withColumns(none).select(*columns))
             .groupBy("row", "doc_id", "source", "size")
             .agg(F.sum("words_taken").alias("taken"), F.sort_array(F.collect_list("shard")).alias("shards")))
    return (taken.join(F.broadcast(targets.withColumnRenamed("source", "name")), F.col("source").eqNullSafe(F.col("name")))
            .select("doc_id", "size", "source_size", "target", "taken", "shards"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the sources of each language are apart in their words, and the words that mark them."""
    return divergence.source_divergence(read(spark, folder, "documents"))
