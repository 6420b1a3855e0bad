"""The corpus operators over the delivered tables, with production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlake.llm import common_lines, language, mixing, near_duplicates, packing, quality, repeats, toxicity, url_filter
from ledgerlake.llm.words import split_words
from ledgerlake.sources.tables import read_table

# Which site paths are wanted; the longest fitting rule decides.
SITE_RULES = [
    url_filter.SiteRule("org", "/", "allow"),
    url_filter.SiteRule("example.org", "/es/", "block"),
    url_filter.SiteRule("example.org", "/en/1", "block"),
    url_filter.SiteRule("com", "/fr/", "allow"),
    url_filter.SiteRule("com", "/de/", "block"),
]
# Gambling, pills, loans, adult and pirated content by host; advertising servers;
# and pages without text of their own by path.
UNWANTED = [
    "*casino*", "*poker*", "*jackpot*", "*slots*", "*-bets*", "bets-*", "*sportsbet*", "*betting*",
    "*pills*", "*viagra*", "*cialis*", "*cheap-meds*", "*payday*", "*quick-loan*", "*porn*", "*xxx*", "*escort*",
    "*warez*", "*torrent*", "*replica-watch*", "ads.*", "adserver.*", "*.doubleclick.*", "tracker.*",
    "*/login*", "*/signin*", "*/cart*", "*/checkout*", "*/wp-admin/*", "*/cgi-bin/*", "*/search/*", "*/tag/*", "*/print/*",
]


def _id_remainder(n: int):
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(n))


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which pages the site rules and the list of unwanted addresses let through."""
    return url_filter.judge_urls(read_table(spark, data_dir, "pages"), SITE_RULES, UNWANTED)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document; a third of them is held out from learning."""
    documents = read_table(spark, data_dir, "documents").withColumn("held_out", _id_remainder(3) == 1)
    model = language.fit_languages(documents.where("not held_out"))
    found = language.identify_languages(documents, model)
    return documents.select("doc_id", "held_out", found.alias("found")).select(
        "doc_id", "held_out", "found.lang_pred", "found.score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document as training sequences, with a checksum of each one's ids."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    packed = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer)
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word, symbol and line counts of every document, and whether it is kept."""
    return quality.judge_quality(read_table(spark, data_dir, "documents"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that an earlier document, or part of it, already holds."""
    return repeats.find_repeats(read_table(spark, data_dir, "documents"))


def number_of_words(text: str = "text"):
    return F.size(split_words(F.coalesce(text, F.lit(""))))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    mixed = mixing.mix_sources(read_table(spark, data_dir, "documents"), number_of_words())
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for every document; a quarter of them is held out from learning."""
    documents = read_table(spark, data_dir, "documents").withColumn("held_out", _id_remainder(4) == 2)
    labels = read_table(spark, data_dir, "labels").where(_id_remainder(4) != 2)
    model = toxicity.fit_toxicity(documents, labels)
    scored = documents.select("doc_id", "held_out", toxicity.toxicity_score(documents, model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.3).cast("int"))


def documents_without_common_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without lines that ten or more of them share."""
    left = common_lines.drop_common_lines(read_table(spark, data_dir, "documents"), min_documents=10)
    return left.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
