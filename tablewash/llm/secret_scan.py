"""Incremental secret scanning across all text versions, scanning each distinct text once per rule.

Texts are content-addressed by SHA-256, and each rule is versioned by a hash of its definition. A
ledger records which rule versions have scanned each blob, along with their findings. A scan processes
only the (blob, rule) pairs missing from the ledger, so new paths to known content need no matching,
and changing a rule reruns only that rule. The ledger stores offsets, never the secrets themselves.
"""

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tablewash.llm.frames import (
    stash_columns,
    salted_join,
    restore_columns,
    to_valid_utf8,
)
from tablewash.operators.group_lookup import GROUP_ROWS, count_rows_per_group
from tablewash.workspace import make_folder, stage

_MANY_PATHS = 100
_FINDINGS_SCHEMA = "array<struct<kind string, start long, end long>>"
_LEDGER_SCHEMA = "blob binary, rules array<string>, findings array<struct<rule string, kind string, start long, end long>>"


@dataclass(frozen=True)
class SecretRule:
    """A detection rule for one kind of secret. Matches are leftmost and non-overlapping.

    Attributes:
        pattern: A regular expression with ASCII character classes, valid in both Python and RE2.
        group: The capture group containing the secret. A finding spans the whole match.
        min_chars: Minimum secret length. Shorter matches are dropped and their text is not rescanned.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1

    @property
    def version(self) -> str:
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> list[tuple[int, int]]:
        matches = re.finditer(self.pattern, text, re.ASCII)
        return [
            match.span()
            for match in matches
            if len(match[self.group]) >= self.min_chars
        ]


# Values assigned to credential-like names, cloud access key ids, and long hexadecimal keys.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)

# Credentials identified by their published format.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]*(?:-----END [A-Z ]*-----)?",
    ),
    SecretRule("web_token", r"\beyJ[\w-]{8,1000}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule(
        "service_token",
        r"\b(?:gh[opsur]_|glpat-|xox[abps]-|[sr]k_live_|AIza)[\w-]{20,}",
    ),
    SecretRule("bearer", r"\bBearer\x20+[\w.~+/-]{20,}=*"),
    SecretRule("url_password", r"://[^\s/:@]+:[^\s/@]+@"),
)


@dataclass(frozen=True)
class BlobLedger:
    """An append-only Parquet log with one entry per blob scan: `blob`, the `rules` applied and their `findings`.

    Entries are self-contained. An interrupted append only leaves more work for the next scan, and
    duplicate entries from concurrent scans are deduplicated on read.
    """

    spark: SparkSession
    location: str

    def entries(self) -> DataFrame:
        make_folder(self.spark, self.location)
        return self.spark.read.schema(_LEDGER_SCHEMA).parquet(self.location)

    def append(self, entries: DataFrame) -> None:
        entries.write.mode("append").parquet(self.location)

    def unseen(self, blobs: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
        """Return each `blob` not yet scanned by all `rules`, with its pending rule versions."""
        scanned_df = (
            self.entries()
            .groupBy("blob")
            .agg(F.flatten(F.collect_set("rules")).alias("seen"))
        )
        pending = F.array_except(_rule_versions(rules), F.coalesce("seen", F.array()))
        return (
            blobs.join(scanned_df, "blob", "left")
            .select("blob", pending.alias("rules"))
            .where(F.size("rules") > 0)
        )

    def findings(self, rules: Sequence[SecretRule]) -> DataFrame:
        """Return each `blob` matched by `rules`, with `findings` sorted by start offset, then rule order."""
        matches_df = self.entries().select("blob", F.inline("findings"))
        matches_df = matches_df.withColumn(
            "rank", F.array_position(_rule_versions(rules), F.col("rule"))
        ).where(F.col("rank") > 0)
        sorted_findings = F.sort_array(
            F.collect_set(F.struct("start", "rank", "end", "kind"))
        )
        findings = F.transform(
            sorted_findings,
            lambda finding: F.struct(finding["kind"], finding["start"], finding["end"]),
        )
        return matches_df.groupBy("blob").agg(
            findings.cast(_FINDINGS_SCHEMA).alias("findings")
        )


def scan_for_secrets(
    docs: DataFrame,
    ledger: BlobLedger,
    rules: Sequence[SecretRule] = BASE_RULES + FORMAT_RULES,
) -> DataFrame:
    """Update the ledger and return every row of `docs` with `blob` and `findings` columns.

    Each finding has a `kind` and `start` and `end` (exclusive) code point offsets into the full text.
    Findings with the same start are sorted in rule order. Null text is treated as empty and has no
    findings. Duplicate rows are preserved, and empty input returns an empty result.

    Args:
        docs: One row per path and version, with a `text` column. Other columns, such as the path,
            pass through unchanged, including nulls. Existing `blob` and `findings` columns are replaced.
    """
    text = F.coalesce(to_valid_utf8(), F.lit(""))
    hashed_df = stash_columns(docs, blob=F.unhex(F.sha2(text, 256)), text=text)
    blobs = stage(count_rows_per_group(hashed_df, ["blob"]))
    pending_df = stage(ledger.unseen(blobs, rules))
    if not pending_df.isEmpty():
        # When few blobs are pending, Spark applies the semi-join first and avoids shuffling scanned texts.
        texts_df = (
            hashed_df.select("blob", "text")
            .dropDuplicates(["blob"])
            .join(pending_df, "blob", "left_semi")
        )
        schema = to_arrow_schema(StructType.fromDDL(_LEDGER_SCHEMA))
        ledger.append(
            texts_df.join(pending_df, "blob").mapInArrow(
                lambda batches: _scan_batches(batches, rules, schema), _LEDGER_SCHEMA
            )
        )

    # Keep blobs with many paths in the lookup even without findings, so these hot keys are salted too.
    needs_lookup = F.isnotnull("findings") | (F.col(GROUP_ROWS) > _MANY_PATHS)
    lookup_df = blobs.join(ledger.findings(rules), "blob", "left").where(needs_lookup)
    joined_df = salted_join(hashed_df, lookup_df, ["blob"], "left")
    findings = F.coalesce("findings", F.array().cast(_FINDINGS_SCHEMA))
    return restore_columns(
        joined_df, docs, blob=F.lower(F.hex("blob")), findings=findings
    )


def _rule_versions(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules]).cast("array<string>")


def _scan_batches(
    batches: Iterator[pa.RecordBatch], rules: Sequence[SecretRule], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        findings = [[] for _ in range(len(batch))]
        row_indices = pc.list_parent_indices(batch["rules"])
        pending_versions = batch["rules"].flatten()
        for rule in rules:
            version = rule.version
            pending_rows = row_indices.filter(pc.equal(pending_versions, version))
            # Prefilter with RE2, which runs in linear time, and extract offsets only from matching texts.
            for row_idx in pending_rows.filter(
                pc.match_substring_regex(batch["text"].take(pending_rows), rule.pattern)
            ).to_pylist():
                findings[row_idx] += [
                    (version, rule.kind, *span)
                    for span in rule.spans(batch["text"][row_idx].as_py())
                ]
        yield pa.record_batch(
            {"blob": batch["blob"], "rules": batch["rules"], "findings": findings},
            schema,
        )
