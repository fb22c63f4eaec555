"""Queries that apply the corpus operators to the tables in a data directory. Each takes (spark, data_dir)."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.llm import language_id
from tablewash.llm.decontamination import find_leaks
from tablewash.llm.domain_classifier import train_domain_classifier
from tablewash.llm.frames import tokenize
from tablewash.llm.html_extraction import extract_main_text
from tablewash.llm.line_dedup import dedup_lines
from tablewash.llm.mixing import mix_to_targets
from tablewash.llm.nearest_neighbours import find_nearest_neighbours
from tablewash.llm.secret_scan import BASE_RULES, BlobLedger, scan_for_secrets
from tablewash.llm.simhash_dedup import find_near_duplicate_groups
from tablewash.llm.substring_dedup import dedup_substrings
from tablewash.llm.url_filter import ALLOW, BLOCK, UrlRule, classify_urls
from tablewash.sources.tables import read_table
from tablewash.workspace import make_temp_folder_uri

URL_RULES = (
    UrlRule(BLOCK, "net", "/"),
    UrlRule(ALLOW, "example.net", "/en/"),
    UrlRule(BLOCK, "example.com", "/de/"),
    UrlRule(ALLOW, "org", "/fr/"),
)

# Target token share for each domain produced by `derive_domain_labels`.
DOMAIN_TARGETS = {"prose": 0.93, "junk": 0.05, "toxic": 0.02}


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by the longest matching rule, falling back to host reputation."""
    classified_df = classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "trust", "distrust"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language. A third are `held_out` from training to measure accuracy."""
    held_out = F.coalesce(
        F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)
    )
    docs = read_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", held_out.alias("held_out")
    )
    model = language_id.train(docs.where(~F.col("held_out")))
    return language_id.identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched item count and the most similar item."""
    leaks_df = find_leaks(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    max_similarity = F.array_max("leaks.similarity")
    best_match = F.get(
        F.filter("leaks", lambda leak: leak["similarity"] == max_similarity), 0
    )
    return leaks_df.select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.zeroifnull(max_similarity).alias("similarity"),
        best_match["item_id"].alias("item_id"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each page's main text, removing site boilerplate."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-document sampling rates so that domain token shares match DOMAIN_TARGETS."""
    mixed_df = mix_by_labels(
        read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    )
    posteriors = (
        F.zeroifnull(F.col("posteriors")[domain]).alias(f"p_{domain}")
        for domain in DOMAIN_TARGETS
    )
    return mixed_df.select(
        "doc_id", "source", "n_tokens", *posteriors, "rate", "n_copies"
    )


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret `spans`, plus counts and a digest of the base-rule findings."""
    ledger = BlobLedger(spark, make_temp_folder_uri(spark, "secret_ledger"))
    scanned_df = scan_for_secrets(read_table(spark, data_dir, "documents"), ledger)

    def filter_findings(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding["start"], finding["end"]
            ),
        )
        return F.array_join(spans, ",")

    base_kinds = [rule.kind for rule in BASE_RULES]
    return scanned_df.select(
        "doc_id",
        *(
            F.size(filter_findings(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_findings(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove from each document the lines within edit distance 1 of an earlier line."""
    return dedup_lines(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's fingerprint and the smallest `doc_id` in its near-duplicate group."""
    groups_df = find_near_duplicate_groups(
        read_table(spark, data_dir, "documents"), shingle_words=3, max_distance=2
    )
    return groups_df.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20+ words, returning per-document word counts and a digest of the kept words."""
    deduped_df = dedup_substrings(
        read_table(spark, data_dir, "documents"), window_words=20
    )
    kept_sha256 = F.sha2(F.array_join(tokenize(F.col("text")), " "), 256)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", kept_sha256.alias("kept_sha256")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all embeddings for the ten nearest neighbours of each one whose id is a multiple of 100."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.where(F.col("vec_id") % 100 == 0), k=10
    )


def derive_domain_labels(labels: DataFrame) -> DataFrame:
    """Return `doc_id` and `domain`: toxic if flagged, otherwise prose or junk by quality. Null if undetermined."""
    quality_domain = F.when(F.col("quality") == 1, "prose").when(
        F.col("quality") == 0, "junk"
    )
    domain = F.when(F.col("toxic") == 1, "toxic").when(
        F.col("toxic") == 0, quality_domain
    )
    return labels.select("doc_id", domain.alias("domain"))


def mix_by_labels(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Add sampling rates to `docs` that meet DOMAIN_TARGETS, using a classifier trained on `labels`."""
    return mix_to_targets(
        docs,
        train_domain_classifier(docs, derive_domain_labels(labels)),
        DOMAIN_TARGETS,
    )
