"""Secrets in document histories, scanned once per distinct content and rule version.

A ledger remembers which content (by SHA-256) was searched with which version
of each rule, and what was found. A new scan reads only contents and rules that
the ledger lacks; findings then reach every document that holds the content.
"""

from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelrank.llm.words import whole_text
from reelrank.operators.ranking import let
from reelrank.sources.workspace import folder_exists


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``min_chars`` characters."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1
    version: int = 1

    @property
    def id(self) -> str:
        return f"{self.kind}@{self.version}"


# A key block with its headers up to the END line. Where that is missing, only what looks like key data belongs to the key.
_KEY_START = r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:\s|\\n)*(?:[A-Za-z-]{1,40}: [^\n]*\n){0,8}"
_KEY = rf"{_KEY_START}(?:[A-Za-z0-9+/=\s\\]*-----END [A-Z ]*PRIVATE KEY-----|(?:\s*[A-Za-z0-9+/=]{{24,}}(?:\\n)?){{1,400}})"

# Runs of fixed characters carry their least length in the pattern: a shorter run holds no match either way.
RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", _KEY, version=2),
    Rule("code_host", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
)

FINDING = "struct<start:bigint,rank:int,end:bigint,kind:string>"
REDACTED = "[secret]"


def content_key(text: Column) -> Column:
    """The address of a content: its SHA-256 digest."""
    return F.unhex(F.sha2(text, 256))


def _spans(text: Column, rule: Rule, rank: int) -> Column:
    """Findings of one rule, leftmost first, as code-point spans.

    The gaps between matches and the matches themselves, taken in turn, add up
    to the positions.
    """
    pattern = F.lit(rule.pattern)
    steps = F.arrays_zip(
        F.split(text, rule.pattern, -1).alias("gap"),
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("match"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("value"),
    )

    def step(state, item):
        start = state["at"] + F.length(item["gap"])
        end = start + F.length(item["match"])
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        found = F.when(F.length(item["value"]) >= rule.min_chars, F.concat(state["found"], F.array(span)))
        return F.struct(
            F.coalesce(end, state["at"]).cast("bigint").alias("at"),
            F.coalesce(found, state["found"]).cast(f"array<{FINDING}>").alias("found"),
        )

    nothing = F.array().cast(f"array<{FINDING}>")
    start = F.struct(F.lit(0).cast("bigint").alias("at"), nothing.alias("found"))
    found = F.aggregate(steps, start, step, lambda state: state["found"])
    return F.when(F.regexp_like(text, pattern), found).otherwise(nothing)


def scan_contents(documents: DataFrame, ledger: DataFrame | None = None, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """New ledger rows ``content, rules, findings`` for the texts of ``documents``.

    ``rules`` lists what this scan searched the content for. Contents for which
    ``ledger`` already holds every rule version are not scanned and give no row.
    A null text counts as an empty one. Only ``text`` is read.
    """
    text = whole_text()
    contents = documents.select(content_key(text).alias("content"), text.alias("text")).groupBy("content")
    contents = contents.agg(F.first("text").alias("text"))
    wanted = F.array(*[F.lit(rule.id) for rule in rules])
    if ledger is None:
        pending = contents.withColumn("rules", wanted)
    else:
        seen = ledger.groupBy("content").agg(F.array_distinct(F.flatten(F.collect_list("rules"))).alias("seen"))
        unseen = F.array_except(wanted, F.coalesce(F.col("seen"), F.array().cast("array<string>")))
        pending = contents.join(seen, "content", "left").select("content", "text", unseen.alias("rules"))
        pending = pending.where(F.size("rules") > 0)
    found = [
        F.when(F.array_contains("rules", rule.id), _spans(F.col("text"), rule, rank)).otherwise(
            F.array().cast(f"array<{FINDING}>")
        )
        for rank, rule in enumerate(rules)
    ]
    return pending.select("content", "rules", F.sort_array(F.concat(*found)).alias("findings"))


def update_ledger(documents: DataFrame, path: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Scan what the ledger stored at ``path`` lacks, append it there, and return the whole ledger.

    Contents that an earlier run searched with the same rule versions are not searched again.
    """
    spark = documents.sparkSession
    stored = spark.read.schema(f"content binary, rules array<string>, findings array<{FINDING}>")
    ledger = stored.parquet(path) if folder_exists(spark, path) else None
    scan_contents(documents, ledger, rules).write.mode("append").parquet(path)
    return stored.parquet(path)


def findings_by_document(
    documents: DataFrame, ledger: DataFrame, columns: list[str], rules: tuple[Rule, ...] = RULES
) -> DataFrame:
    """``columns`` of every document with its ``findings`` (an empty array if it has none), sorted by position.

    Only findings of the given rule versions count. ``columns`` may not include ``content`` or ``findings``.
    """
    if {"content", "findings"} & set(columns):
        raise ValueError("content and findings are names of this operator's own columns")

    def current(finding):
        return reduce(or_, [(finding["kind"] == rule.kind) & F.array_contains("rules", rule.id) for rule in rules])

    known = ledger.select("content", F.filter("findings", current).alias("findings")).where(F.size("findings") > 0).groupBy("content")
    known = known.agg(F.array_distinct(F.sort_array(F.flatten(F.collect_list("findings")))).alias("findings"))
    return (
        documents.select(*columns, content_key(whole_text()).alias("content"))
        .join(known, "content", "left")
        .select(*columns, F.coalesce("findings", F.array().cast(f"array<{FINDING}>")).alias("findings"))
    )


def redact(text: Column, findings: Column) -> Column:
    """The text with each found span, or run of overlapping spans, replaced by one marker."""

    def step(state, span):
        before = F.substr(text, (state["at"] + 1).cast("int"), (span["start"] - state["at"]).cast("int"))
        parts = F.when(span["start"] < state["at"], state["parts"]).otherwise(
            F.concat(state["parts"], F.array(before, F.lit(REDACTED)))
        )
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), parts.alias("parts"))

    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast("array<string>").alias("parts"))
    state = F.aggregate(findings, start, step)
    whole = let(state, lambda s: F.concat(F.array_join(s["parts"], ""), F.substr(text, (s["at"] + 1).cast("int"))))
    return F.when(F.size(findings) > 0, whole).otherwise(text)
