"""Incremental secret scanning across all file versions, using only built-in Spark functions.

Each text is content-addressed by its SHA-256 hash, the *blob*. The ledger records the scan result for each
(blob, rule version) pair, including empty results. Only pairs missing from the ledger are scanned, so copied,
renamed or restored texts are never rescanned, and changing a rule reruns only that rule. The ledger stores
offsets, never the secrets themselves.
"""

import hashlib
from codecs import BOM_UTF32_BE
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelftrace.functions.evaluation import let
from shelftrace.llm.documents import (
    is_broadcastable,
    pack_row,
    text_or_empty,
    unpack_row_with_text,
)
from shelftrace.operators.skew import skew_aware_lookup
from shelftrace.sources.locations import Location, new_attempt_options
from shelftrace.sources.scratch import materialize

_SPANS_TYPE = "array<struct<start:long,end:long>>"
_LEDGER_SCHEMA = f"blob binary, rule_version string, spans {_SPANS_TYPE}"


@dataclass(frozen=True)
class Rule:
    """Flags leftmost non-overlapping matches of a Java regex whose ``group`` has at least ``min_length`` characters.

    The pattern must not match the empty string.
    """

    kind: str
    pattern: str
    min_length: int = 1
    group: int = 0

    @property
    def version(self) -> str:
        """An identifier that changes whenever any field of the rule changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
        2,
    ),
    Rule("access", "AKIA[A-Z0-9]{14,}"),
    Rule("hex", "[0-9a-f]{16,}"),
)
# Documented formats of common credentials.
RULES = (
    *BASE_RULES,
    Rule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:[A-Za-z0-9+/=\s]*+-----END [A-Z ]{1,40}-----)?",
    ),
    Rule("github", "gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", "xox[abprs]-[A-Za-z0-9-]{20,}"),
    Rule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    Rule("url_password", r"://[^\s:/@]{1,64}:[^\s:/@]{6,128}@"),
)


@dataclass(frozen=True)
class SecretLedger:
    """A Parquet directory of scan results keyed by blob and rule version. The directory need not exist yet.

    The methods accept any DataFrame with a ``text`` column and pass through other columns, such as path and
    revision. Null text is treated as empty and has no findings. Each ledger row is self-contained, so after an
    interrupted scan the next one processes only the missing pairs.
    """

    location: Location
    rules: tuple[Rule, ...] = RULES

    def entries(self) -> DataFrame:
        """Return the stored ``blob``, ``rule_version`` and ``spans`` for the current rules."""
        spark = self.location.spark
        if not self.location.exists():
            null_columns = [
                F.lit(None).cast(data_type)
                for data_type in ("binary", "string", _SPANS_TYPE)
            ]
            return (
                spark.range(0)
                .select(*null_columns)
                .toDF("blob", "rule_version", "spans")
                .limit(0)
            )
        ledger_df = spark.read.schema(_LEDGER_SCHEMA).parquet(self.location.pattern)
        return ledger_df.filter(
            F.col("rule_version").isin([rule.version for rule in self.rules])
        )

    def update(self, versions_df: DataFrame) -> int:
        """Scan the (blob, rule version) pairs missing from the ledger and return how many were scanned."""
        texts_df = versions_df.select(_blob_hash(), text_or_empty().alias("text"))
        pending_df = materialize(self._pending(texts_df.select("blob")))
        num_pairs = (
            pending_df.agg(F.sum(len(self.rules) - F.bit_count("scanned"))).first()[0]
            or 0
        )
        if num_pairs:
            if is_broadcastable(pending_df):
                texts_df = texts_df.join(
                    F.broadcast(pending_df.select("blob")), "blob", "left_semi"
                )
            # Deduplication runs before and after the shuffle, and all later steps reuse its partitioning.
            unscanned_df = texts_df.dropDuplicates(["blob"]).join(pending_df, "blob")
            self._scan(unscanned_df).write.mode("append").options(
                **new_attempt_options()
            ).parquet(self.location.path)
        return num_pairs

    def findings(self, versions_df: DataFrame) -> DataFrame:
        """Update the ledger and add a ``findings`` column: kind, start and exclusive end, in code points.

        Findings are sorted by start, then by rule. An existing ``findings`` column is replaced.
        """
        joined_df = self._rows_with_findings(versions_df)
        return joined_df.select(
            F.col("row").withField("findings", F.col("findings")).alias("row")
        ).select("row.*")

    def redact(
        self, versions_df: DataFrame, placeholder: str = "[REDACTED]"
    ) -> DataFrame:
        """Update the ledger and replace flagged text with ``placeholder``. Rows without findings are unchanged."""
        redacted = _redact_spans(F.col("row.text"), F.col("findings"), placeholder)
        return unpack_row_with_text(
            self._rows_with_findings(versions_df),
            F.when(F.size("findings") > 0, redacted),
        )

    def _rule_number(self) -> Column:
        rule_versions = F.lit([rule.version for rule in self.rules])
        return (F.array_position(rule_versions, F.col("rule_version")) - 1).cast("int")

    def _pending(self, blobs_df: DataFrame) -> DataFrame:
        """Return blobs with at least one rule left to run. Bit ``n`` of ``scanned`` is set if rule ``n`` has run."""
        rule_bit = F.call_function(
            "shiftleft", F.lit(1).cast("long"), self._rule_number()
        )
        bits_df = blobs_df.withColumn("bit", F.lit(0).cast("long")).union(
            self.entries().select("blob", rule_bit)
        )
        status_df = bits_df.groupBy("blob").agg(
            F.bit_or("bit").alias("scanned"), (F.min("bit") == 0).alias("is_wanted")
        )
        return status_df.filter(
            F.col("is_wanted") & (F.bit_count("scanned") < len(self.rules))
        ).drop("is_wanted")

    def _scan(self, unscanned_df: DataFrame) -> DataFrame:
        """Run the pending rules and return ledger rows. End offsets are a running sum of gap and match lengths."""
        scans = [
            F.when(
                F.getbit("scanned", F.lit(rule_index)) == 0,
                F.struct(
                    F.lit(rule.version).alias("rule_version"),
                    _matches(rule).alias("matches"),
                ),
            )
            for rule_index, rule in enumerate(self.rules)
        ]
        matches_df = (
            unscanned_df.select("blob", F.inline(F.array(*scans)))
            .filter(F.col("rule_version").isNotNull())
            .select(
                "blob",
                "rule_version",
                F.posexplode_outer("matches").alias("number", "match"),
            )
        )
        window = (
            Window.partitionBy("blob", "rule_version")
            .orderBy("number")
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        offsets_df = matches_df.withColumn(
            "end", F.sum(F.col("match.gap") + F.col("match.length")).over(window)
        )
        span = F.struct((F.col("end") - F.col("match.length")).alias("start"), "end")
        spans = F.sort_array(F.collect_list(F.when(F.col("match.counts"), span)))
        return offsets_df.groupBy("blob", "rule_version").agg(spans.alias("spans"))

    def _rows_with_findings(self, versions_df: DataFrame) -> DataFrame:
        self.update(versions_df)
        kinds = F.lit([rule.kind for rule in self.rules])
        spans_df = self.entries().select(
            "blob", self._rule_number().alias("rule"), F.inline("spans")
        )
        sorted_spans = F.sort_array(F.collect_set(F.struct("start", "rule", "end")))
        labeled_spans = F.transform(
            sorted_spans,
            lambda span: F.struct(F.get(kinds, span.rule), span.start, span.end),
        )
        schema = "array<struct<kind:string,start:long,end:long>>"
        findings_df = materialize(
            spans_df.groupBy("blob").agg(labeled_spans.cast(schema).alias("findings"))
        )

        packed_df = versions_df.select(pack_row(), _blob_hash())
        if is_broadcastable(findings_df, 64 * F.size("findings").cast("long")):
            joined_df = packed_df.join(F.broadcast(findings_df), "blob", "left")
        else:
            joined_df = skew_aware_lookup(packed_df, findings_df, "blob", "left")
        return joined_df.select(
            "row", F.coalesce("findings", F.array().cast(schema)).alias("findings")
        )


def _blob_hash() -> Column:
    return F.unhex(F.sha2(text_or_empty(), 256)).alias("blob")


def _matches(rule: Rule) -> Column:
    """For each match in ``text``, return the preceding gap length, the match length and whether it is a finding."""
    pattern = F.lit(rule.pattern)
    parts = F.arrays_zip(
        F.split("text", rule.pattern).alias("gap"),
        F.regexp_extract_all("text", pattern, 0).alias("whole"),
        F.regexp_extract_all("text", pattern, rule.group).alias("secret"),
    )
    match_stats = F.transform(
        F.filter(parts, lambda part: part.whole.isNotNull()),
        lambda part: F.struct(
            F.length(part.gap).alias("gap"),
            F.length(part.whole).alias("length"),
            (F.length(part.secret) >= rule.min_length).alias("counts"),
        ),
    )
    return F.when(F.col("text").rlike(rule.pattern), match_stats)


def _redact_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace possibly overlapping spans with ``placeholder``, slicing in UTF-32 for constant-time indexing."""
    starts = F.array_prepend(F.sort_array(spans["end"]), F.lit(0).cast("long"))
    ends = F.array_append(F.sort_array(spans["start"]), F.length(text).cast("long"))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.struct(start.alias("start"), (end - start).alias("size")),
    )
    valid_gaps = F.filter(
        gaps,
        lambda gap, index: (gap.size > 0) | (index == 0) | (index == F.size(spans)),
    )

    def decode_gap(utf32: Column, gap: Column) -> Column:
        """Decode one gap. The decoder strips one leading BOM, so prepend one to preserve any BOM in the text."""
        return F.decode(
            F.concat(
                F.lit(BOM_UTF32_BE), F.substring(utf32, 4 * gap.start + 1, 4 * gap.size)
            ),
            "UTF-32",
        )

    segments = let(
        F.encode(text, "UTF-32"),
        lambda utf32: F.transform(valid_gaps, lambda gap: decode_gap(utf32, gap)),
    )
    return F.array_join(segments, placeholder)
