"""Predefined jobs that apply each operator to a directory of corpus tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic),
``pages`` (page_id, url, html), ``benchmark`` (item_id, text) and ``conversations`` (conv_id, turn,
role, text).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from scenecat.llm import (
    decontamination,
    exact_dedup,
    filter_audit,
    merkle,
    packing,
    simhash,
    url_filter,
    warc,
)
from scenecat.llm.conversations import repair_conversations
from scenecat.llm.documents import in_fold, read_table
from scenecat.llm.language_id import LanguageIdentifier
from scenecat.llm.language_model import LanguageModel
from scenecat.llm.pii.detector import PiiDetector
from scenecat.llm.pii.patterns import KINDS, STRICT_KINDS
from scenecat.llm.pii.starter import (
    inject_synthetic_examples,
    generate_synthetic_examples,
)
from scenecat.llm.toxicity import ToxicityModel
from scenecat.sinks.store import Workspace

# Crawl policy: (host, path, verdict) rules, plus a blocklist of spam hosts that need no rule.
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)
BLOCKED_HOSTS = tuple(
    f"{site}.example.{tld}"
    for site in (
        "ads-track",
        "adult-x",
        "casino-win",
        "cheap-pills",
        "free-bets",
        "spam-farm",
    )
    for tld in ("com", "net", "org")
)

# Texts scoring at or above this value are classified as toxic.
TOXICITY_THRESHOLD = 0.7

_TOXICITY_FOLD = (1, 3)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked based on its URL."""
    classified_df = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"),
        spark.createDataFrame(URL_RULES, "host string, path string, verdict string"),
        spark.createDataFrame(BLOCKED_HOSTS, "string").toDF("host"),
    )
    return classified_df.select("page_id", "host", "path", "rule", "verdict")


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the copy retained by exact deduplication."""
    return exact_dedup.find_duplicates(read_table(spark, data_dir, "documents"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and near-duplicate group."""
    groups_df = simhash.find_near_duplicates(read_table(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's languages with a model trained on 75% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 4)
    prediction = LanguageIdentifier.fit(docs.where(~held_out)).identify("text")
    return docs.select(
        "doc_id", held_out.alias("held_out"), prediction.alias("found")
    ).selectExpr(
        "doc_id",
        "held_out",
        "found.lang AS lang_pred",
        "found.score",
        "to_json(found.shares) AS shares",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document for toxicity with a model trained on two thirds of the labels."""
    score = train_toxicity_model(spark, data_dir).score("text")
    scored_df = read_table(spark, data_dir, "documents").select(
        "doc_id", in_fold(*_TOXICITY_FOLD).alias("held_out"), score.alias("score")
    )
    return scored_df.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the documents."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 10)
    scores_df = LanguageModel.fit(docs.where(~held_out)).score(docs)
    return scores_df.select(
        "doc_id", held_out.alias("held_out"), *scores_df.columns[1:]
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Archive all pages as WARC, then read the archives back and index them.

    Output goes to ``output_dir``, or to the shared directory by default. Anything that could not be
    read back is logged to the ``gaps`` table in the same location.
    """
    workspace = Workspace(spark, output_dir)
    pages = read_table(spark, data_dir, "pages")
    return warc.archive_and_index(pages, workspace.location, workspace.table("gaps"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, with counts and a SHA-256 digest of the strict-rule matches.

    The detector is trained on synthetic examples, both standalone and injected into a sample of
    these documents. ``n_spans`` counts all detected spans, including secrets.
    """
    docs = read_table(spark, data_dir, "documents")
    detector = PiiDetector.fit(
        generate_synthetic_examples(spark).union(inject_synthetic_examples(docs))
    )
    strict_spans = F.filter("spans", lambda span: span["strict"])
    count_template = (
        "bigint(size(filter(spans, s -> s.strict AND s.kind = '{0}'))) AS n_{0}"
    )
    return docs.select("doc_id", detector.spans().alias("spans")).select(
        "doc_id",
        *(expr(count_template.format(kind)) for kind in STRICT_KINDS),
        sha2(_format_spans(strict_spans), 256).alias("base_sha256"),
        _format_spans(col("spans")).alias("spans"),
        size("spans").cast("bigint").alias("n_spans"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return the position of each chunk."""
    return build_packing_manifest(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark passage."""
    return decontamination.report_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report removals per source for every ordering of four quality filters and dedup (E)."""
    filters = filter_audit.quality_filters()
    flags_df = filter_audit.flag_documents(
        read_table(spark, data_dir, "documents"), filters
    )
    counts_df = filter_audit.count_masks(
        flags_df, read_table(spark, data_dir, "labels")
    )
    return filter_audit.audit_filter_orders(counts_df, "".join([*filters, "E"]))


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair each conversation and count its defects."""
    return repair_conversations(read_table(spark, data_dir, "conversations"))


def document_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a Merkle tree for each document, to be stored and compared against a later crawl."""
    docs = read_table(spark, data_dir, "documents")
    return merkle.with_merkle_trees(docs, tree="text").select("doc_id", "tree")


def train_toxicity_model(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Train a toxicity model on the labelled documents, excluding the held-out fold."""
    train_labels = read_table(spark, data_dir, "labels").where(
        ~in_fold(*_TOXICITY_FOLD)
    )
    return ToxicityModel.fit(read_table(spark, data_dir, "documents"), train_labels)


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and replace each chunk's token ids with their CRC32 checksum."""
    packed_df = packing.pack_documents(docs)
    return packed_df.withColumn("ids", crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def _format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:stop`` values, sorted by kind and position."""

    def with_sort_key(span: Column) -> Column:
        label = concat_ws(":", span["kind"], span["start"], span["stop"])
        kind_index = array_position(lit(list(KINDS)), span["kind"])
        return struct(kind_index, span["start"], label.alias("label"))

    return array_join(sort_array(transform(spans, with_sort_key))["label"], ",")
