"""Jobs that apply the training-data operators to the tables of a data folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardlake.llm.chat import format_conversations, read_examples
from wardlake.llm.exact_duplicates import exact_duplicates
from wardlake.llm.jaccard_join import similar_documents
from wardlake.llm.language_model import score_documents
from wardlake.llm.mixing import mix_sources
from wardlake.llm.near_duplicates import near_duplicates
from wardlake.llm.neighbours import nearest_neighbours
from wardlake.llm.packing import pack_documents
from wardlake.llm.repetitions import collapse_repetitions
from wardlake.llm.storage import materialise, small_side
from wardlake.llm.token_files import read_token_files, write_token_files
from wardlake.llm.tokens import tokenizer_file
from wardlake.llm.toxicity import score_toxicity, train_toxicity
from wardlake.session import new_run_folder

TOXIC_FROM = 0.7


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(parts: int) -> Column:
    """Fold of a document, from a checksum of its id as text."""
    return F.crc32(F.col("doc_id").cast("string")) % parts


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents that share four fifths of their word pairs."""
    return near_duplicates(_table(spark, data_dir, "documents"), width=2)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of all documents under a model of six sevenths of them."""
    return score_documents(_table(spark, data_dir, "documents"), _fold(7) == 2)


def chat_digests(turns: DataFrame) -> DataFrame:
    """Format conversations as training examples, and check sums of what can be read back from them."""
    read = read_examples(materialise(format_conversations(turns), "chat"))
    lines = F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"), "formatted_chars")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose texts differ in blanks at most."""
    return exact_duplicates(_table(spark, data_dir, "documents"))


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Places of all documents in sequences of 1024 tokens."""
    return pack_documents(_table(spark, data_dir, "documents"), tokenizer_file("byte_bpe_50k.json"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding."""
    vectors = _table(spark, data_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def mixed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document enter a mix of one and a half times the corpus."""
    return mix_sources(_table(spark, data_dir, "documents")).select("doc_id", "size", "source_size", "target", "taken")


def token_file_contents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as compressed token ids, and list what the files hold."""
    folder = new_run_folder(spark, "token-files")
    write_token_files(_table(spark, data_dir, "documents"), tokenizer_file("word_bpe_49k.json"), folder)
    return read_token_files(spark, folder).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, by a model that has not seen the labels of the held-out third."""
    docs = _table(spark, data_dir, "documents")
    model = train_toxicity(docs, _table(spark, data_dir, "labels").where(_fold(3) != 1))
    return score_toxicity(docs, model).select(
        "doc_id", (_fold(3) == 1).alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def jaccard_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by a Jaccard similarity of 0.85 over runs of four words."""
    return similar_documents(_table(spark, data_dir, "documents"))


def repetition_digests(docs: DataFrame) -> DataFrame:
    """Longest periodic run of each text, and check sums of all its runs and of the text without repetitions."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    text = F.concat(F.array_join(lines, "\n"), F.when(F.size("runs") > 0, "\n").otherwise(""))
    return collapse_repetitions(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
        F.sha2(text, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


# Stages of the corpus pipeline: each takes documents and returns those that go on.
#
# Operators name rows by ``doc_id``, which may be missing or occur twice. The stages
# therefore give them a hash of id and text instead, so that a decision meets the very row
# it was made for. Rows equal in both share every decision.

KEY = "_row_key"


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that a model fitted on all labels does not call toxic; a null text is not toxic."""
    scores = score_toxicity(_by_key(docs), train_toxicity(docs, _table(spark, data_dir, "labels")))
    return _without(docs, scores.where(F.col("score") >= TOXIC_FROM))


def drop_exact_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One row of every group of equal texts, null and empty ones together; repeated rows are such a group."""
    left = _without(docs, exact_duplicates(_by_key(docs)).where("not kept")).withColumn(KEY, _key())
    repeated = materialise(left.groupBy(KEY).count().where("count > 1").select(KEY), "pipeline")
    repeated = small_side(repeated, repeated.count())
    single = left.join(repeated, KEY, "left_anti")
    return single.unionByName(left.join(repeated, KEY, "left_semi").dropDuplicates([KEY])).drop(KEY)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of every group that shares four fifths of its runs of five words; one without words stays."""
    return _without(docs, near_duplicates(_by_key(docs)).where("not kept"))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them; a null source is a source of its own."""
    copies = materialise(mix_sources(_by_key(docs)).select(F.col("doc_id").alias(KEY), "copies").dropDuplicates([KEY]), "pipeline")
    joined = docs.withColumn(KEY, _key()).join(small_side(copies, copies.count()), KEY)
    return joined.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens: every piece with its ids and its place. A null text is one end token."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"), with_ids=True, known_words=250_000)


def _key() -> Column:
    return F.xxhash64("doc_id", "text")


def _by_key(docs: DataFrame) -> DataFrame:
    return docs.withColumn("doc_id", _key())


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows whose key is not among the rejected; the texts only move where these are too many to send along."""
    keys = materialise(rejected.select(F.col("doc_id").alias(KEY)).distinct(), "pipeline")
    return docs.withColumn(KEY, _key()).join(small_side(keys, keys.count()), KEY, "left_anti").drop(KEY)
