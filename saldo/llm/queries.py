"""One function per training-data query: a session and a folder of tables in, a frame out."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from saldo.llm import (
    byte_bpe,
    chat_format,
    decontamination,
    line_runs,
    lm_filter,
    near_duplicates,
    nearest,
    personal_data,
    phrases,
    repeated_bytes,
    spelling,
    toxicity,
    word_bpe,
)
from saldo.workspace import materialize


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(os.path.join(tables_dir, f"{name}.parquet"))


def fold() -> Column:
    """The document's fold, 0 to 4, from its id."""
    return F.crc32(F.col("doc_id").cast("string")) % 5


def lm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language-model score of every document by a model of the documents outside fold 1."""
    docs = table(spark, tables_dir, "documents")
    model, counts = lm_filter.fit(docs.where(fold() != 1))
    return lm_filter.score_texts(docs, model, counts).select(
        "doc_id", (fold() == 1).alias("held_out"), "n_tokens", "n_known", F.lit(model.n).cast("long").alias("train_tokens"), "base_score", "score"
    )


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each document that contains a benchmark text, with the text's id and the edits."""
    return decontamination.find_leaks(table(spark, tables_dir, "documents"), table(spark, tables_dir, "benchmark"))


def near_duplicate_classes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its class of near duplicates."""
    return near_duplicates.classify(table(spark, tables_dir, "documents"))


def repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the runs of lines that earlier documents hold."""
    return line_runs.mark_repeated_lines(table(spark, tables_dir, "documents"))


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a model of the labelled documents outside fold 0."""
    docs = table(spark, tables_dir, "documents")
    model = toxicity.fit(docs.where(fold() != 0), table(spark, tables_dir, "labels"))
    scores = toxicity.score(docs, model)
    return scores.select("doc_id", (fold() == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "exact", "misspelled", "quoted")


def vocabulary() -> byte_bpe.Vocabulary:
    """The multilingual vocabulary in the folder that TOKENIZER_DIR names."""
    return byte_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of tokens, and digests of their ids and of the text decoded from them."""
    decoded = byte_bpe.encode(table(spark, tables_dir, "documents"), vocabulary(), decoded=True)
    return decoded.select(
        "doc_id",
        F.size("tokens").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("tokens").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def chat_digests(turns: DataFrame) -> DataFrame:
    """Formats conversations and describes what can be read back from the result."""
    chats = chat_format.format_chats(turns)
    learned = chat_format.learned_text(F.col("segments"))
    back = chats.select("conv_id", "formatted", "valid", learned.alias("learned"), chat_format.parse(F.col("formatted")).alias("turns"))
    lines = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return back.select(
        "conv_id",
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(lines, 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"),
        F.sha2("learned", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
        "valid",
    )


def nearest_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 vectors with the largest inner product for every vector whose id is divisible by 20."""
    vectors = table(spark, tables_dir, "embeddings")
    return nearest.search(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left of every document without byte strings that occur twice, as a digest."""
    cleaned = repeated_bytes.remove_repeated(table(spark, tables_dir, "documents"))
    return cleaned.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of the personal data in every document."""
    docs = table(spark, tables_dir, "documents")
    tagged = personal_data.tag(docs, personal_data.fit(docs))
    kinds = F.array(*map(F.lit, personal_data.KINDS))
    placed = F.concat("base", "added")
    by_kind = F.sort_array(F.transform(placed, lambda s: F.struct(F.array_position(kinds, s["kind"]).alias("at"), s["start"].alias("start"), s["end"].alias("end"), s["kind"].alias("kind"))))
    line = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    number = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return tagged.select("doc_id", *map(number, personal_data.KINDS), F.sha2(line(F.col("base")), 256).alias("base_sha256"), line(by_kind).alias("spans"))


def spelling_variants(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every word of seven letters and more that occurs twice, with its more frequent form.

    One occurrence in 31, chosen by a hash of the document and the word, loses a letter, so that
    words are misspelled as in scanned texts."""
    docs = table(spark, tables_dir, "documents")
    runs = F.regexp_extract_all(F.col("text").cast("string"), F.lit("[A-Za-z\\u00C0-\\u00FF]{7,}"), F.lit(0))
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    run = docs.select("doc_id", F.explode(runs).alias("run")).select("doc_id", F.translate("run", upper, upper.lower()).alias("run"))
    damage = F.crc32(F.concat(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), F.lit(":"), F.col("run")))
    at = (F.col("damage") % F.length("run")).cast("int")
    lost = F.concat(F.substring(F.col("run"), F.lit(1), at), F.substring(F.col("run"), at + 2, F.length("run")))
    words = run.withColumn("damage", damage).select(F.when(F.col("damage") % 31 == 0, lost).otherwise(F.col("run")).alias("word"))
    counts = words.where(F.length("word") >= 7).groupBy("word").agg(F.count("word").alias("n")).where("n >= 2")
    return spelling.group_variants(materialize(counts, "spelling-words"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2000 phrases of each language whose words belong together most."""
    scored = phrases.collocations(phrases.frequent_phrases(table(spark, tables_dir, "documents")))
    place = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return scored.withColumn("rank", place).where("rank <= 2000").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", F.col("score").cast("long"))


def word_bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's number of word-BPE tokens, and digests of their ids and of the text
    decoded from them."""
    words = word_bpe.read_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = table(spark, tables_dir, "documents")
    encoded = word_bpe.encode(docs, word_bpe.fit(docs, words), decoded=True)
    return encoded.select("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
