"""Find secrets in every historical version of every file, scanning each content once.

A ledger folder remembers which contents (by SHA-256) were scanned with which
version of which rule, and what was found.  A scan looks only at pairs of content and
rule version that are not in the ledger, then joins the findings back to all rows with
that content.  A changed rule gets a new version and is run again over everything.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmart.llm.columns import free_name
from starmart.session import freeze


@dataclass(frozen=True)
class Rule:
    """A kind of secret: leftmost matches of `pattern` whose `group` has `least` characters.

    `hint` is a cheap pattern that every text with a match contains.
    """

    kind: str
    pattern: str
    hint: str
    group: int = 0
    least: int = 1

    @property
    def version(self) -> str:
        """Changes with anything that can change the findings."""
        return hashlib.sha256(repr((self.kind, self.pattern, self.group, self.least)).encode()).hexdigest()[:16]


_KEYWORD = r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]"""

# A key from its BEGIN line through the END line of the same name.  Without that line it ends
# with its base64 text: after "Name: value" lines and a blank line come lines of base64 characters
# only, padding and a checksum.  Line breaks may be written as \n, and lines may be indented or quoted.
_BREAK = r"(?:[\x20\t]*+(?:\r?\n|(?:\\r)?\\n)[\x20\t>]*+)"
_PRIVATE_KEY = (
    r"-----BEGIN ([A-Z ]*PRIVATE KEY(?: BLOCK)?)-----"
    r"(?:[^-]*+(?:-(?!----(?:BEGIN|END) )[^-]*+)*+-----END \1-----"
    rf"|(?:{_BREAK}[A-Za-z-]++:\x20[^\n\\]*+)*+(?:{_BREAK}(?={_BREAK}))?+"
    rf"(?:(?:{_BREAK}|[\x20\t])*+[A-Za-z0-9+/]{{20,}}+|{_BREAK}[A-Za-z0-9+/]++(?==*+[\x20\t]*+(?:[\r\n\\\"'<]|\z)))*+"
    rf"=*+(?:{_BREAK}=[A-Za-z0-9+/]{{4}})?+)"
)

#: In the order in which kinds are listed for one start position.
RULES = (
    Rule("assign", _KEYWORD + r"""\x20*["']?([A-Za-z0-9+/_.=-]+)""", _KEYWORD, group=2, least=6),
    Rule("access", r"AKIA[A-Z0-9]{16,}", "AKIA"),
    Rule("hex", r"[0-9a-f]{24,}", r"[0-9a-f]{24}"),
    Rule("private_key", _PRIVATE_KEY, "PRIVATE KEY"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}", r"\.eyJ"),
    Rule("host_token", r"gh[pousr]_[A-Za-z0-9]{36,}", r"gh[pousr]_"),
)

_SCANNED = "blob binary, rule string"
_FINDINGS = "blob binary, rule string, kind string, start long, end long"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """A table of the ledger; empty before its first scan."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def _matches(rule: Rule) -> Column:
    """Matches of a rule with the text before each: array of (gap, size, checked)."""
    text, pattern = F.col("text"), F.lit(rule.pattern)
    found = F.regexp_extract_all(text, pattern, F.lit(0))
    checked = F.regexp_extract_all(text, pattern, F.lit(rule.group))
    # Splitting at the matches gives what stands between them.
    gaps = F.slice(F.split(text, rule.pattern, -1), 1, F.size(found))
    return F.zip_with(
        gaps, F.arrays_zip(found.alias("whole"), checked.alias("part")),
        lambda gap, match: F.struct(
            F.length(gap).cast("long").alias("gap"), F.length(match["whole"]).cast("long").alias("size"),
            F.length(match["part"]).alias("checked")),
    )


def scan_new(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the contents of `versions` (blob, text, one row each or more) not yet in the ledger.

    Findings are written before the pairs are marked as scanned.  A scan that
    stops in between is repeated by the next one and finds the same.
    """
    spark = versions.sparkSession
    scanned = _read(spark, f"{ledger}/scanned", _SCANNED).groupBy("blob").agg(F.collect_set("rule").alias("done"))
    wanted = F.array(*[F.lit(rule.version) for rule in rules])
    todo = freeze(
        versions.groupBy("blob").agg(F.min("row").alias("row")).join(scanned, "blob", "left")
        .select("blob", "row", F.array_except(wanted, F.coalesce("done", F.array().cast("array<string>"))).alias("todo"))
        .filter(F.size("todo") > 0),
        "secret-scan")
    texts = versions.join(todo.select("row", "todo", F.col("blob").alias("wanted")), "row")
    texts = texts.filter(F.col("blob") == F.col("wanted")).select("blob", "text", "todo")
    hinted = F.array_compact(F.array(*[
        F.when(F.array_contains("todo", rule.version) & F.col("text").rlike(rule.hint), rule.version) for rule in rules
    ]))
    # Few texts hold a hint; only these are taken apart.
    likely = freeze(
        texts.select("blob", "text", hinted.alias("todo")).filter(F.size("todo") > 0).dropDuplicates(["blob"]),
        "secret-scan")
    found = None
    for rule in rules:
        matches = likely.filter(F.array_contains("todo", rule.version)).select(
            "blob", F.posexplode(_matches(rule)).alias("at", "match"))
        # Ends of the matches so far; a text's own matches are the only rows of its window.
        end = F.expr("sum(match.gap + match.size) OVER (PARTITION BY blob ORDER BY at)")
        rows = matches.withColumn("end", end).filter(F.col("match.checked") >= rule.least).select(
            "blob", F.lit(rule.version).alias("rule"), F.lit(rule.kind).alias("kind"),
            (F.col("end") - F.col("match.size")).alias("start"), "end")
        found = rows if found is None else found.union(rows)
    found.write.mode("append").parquet(f"{ledger}/findings")
    todo.select("blob", F.explode("todo").alias("rule")).write.mode("append").parquet(f"{ledger}/scanned")


def find_secrets(docs: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """(doc_id, spans) for every row of `docs` (doc_id, text), scanning what the ledger lacks.

    `spans` is an array of (start, order, kind, end), by start and then by the
    order of the rules; positions count code points and `end` is exclusive.

    `docs` may hold many versions of one doc_id.  NULL texts count as empty and
    hold nothing.  Equal rows get equal spans.  An empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    blob = F.unhex(F.sha2(text, 256))
    # A row is found again by its id and content, never by its place.
    keyed = docs.select(F.xxhash64("doc_id", blob).alias("row"), "doc_id", blob.alias("blob"), text.alias("text"))
    rows = freeze(keyed.select("row", "doc_id", "blob"), "secret-versions")
    contents = keyed.select("row", "blob", "text")
    scan_new(contents, ledger, rules)
    order = F.create_map(*[F.lit(x) for i, rule in enumerate(rules) for x in (rule.version, i)])
    found = (
        _read(docs.sparkSession, f"{ledger}/findings", _FINDINGS)
        .filter(F.col("rule").isin([rule.version for rule in rules]))
        .groupBy("blob")
        .agg(F.sort_array(F.collect_set(F.struct("start", order[F.col("rule")].alias("order"), "kind", "end"))).alias("spans"))
    )
    return rows.join(found, "blob", "left").select(
        "doc_id", "blob", F.coalesce("spans", F.expr("cast(array() AS array<struct<start: bigint, `order`: int, kind: string, end: bigint>>)"))
        .alias("spans"))


def spans_text(spans: Column) -> Column:
    """Spans as kind:start:end, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def mask_secrets(docs: DataFrame, ledger: str, mask: str = "[secret]") -> DataFrame:
    """`docs` with every secret in `text` replaced by `mask`; overlapping spans get one mask.

    All rows and columns stay; texts without secrets are unchanged.
    """
    blob, found_spans = free_name(docs, "blob"), free_name(docs, "spans")
    content = F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))
    found = find_secrets(docs, ledger).filter(F.size("spans") > 0).select(
        F.col("blob").alias(blob), F.col("spans").alias(found_spans)).dropDuplicates([blob])
    none = F.expr("cast(array() AS array<struct<start: bigint, end: bigint>>)")

    def join_up(done: Column, span: Column) -> Column:
        last = F.element_at(done, -1)
        alone = F.array(F.struct(span["start"].alias("start"), span["end"].alias("end")))
        longer = F.array(F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end")))
        return F.when(F.size(done) == 0, alone).when(
            span["start"] < last["end"], F.concat(F.slice(done, 1, F.size(done) - 1), longer)
        ).otherwise(F.concat(done, alone))

    spans = F.aggregate(found_spans, none, join_up)
    edges = F.concat(F.array(F.lit(0).cast("long")), F.flatten(F.transform(spans, lambda s: F.array(s["start"], s["end"]))),
                     F.array(F.length("text").cast("long")))
    # Between the edges stand kept text and secrets in turn.
    kept = F.transform(
        F.sequence(F.lit(1), F.size(edges), F.lit(2)),
        lambda i: F.substring(F.col("text"), (edges[i - 1] + 1).cast("int"), (edges[i] - edges[i - 1]).cast("int")))
    masked = F.when(F.col(found_spans).isNull(), F.col("text")).otherwise(F.array_join(kept, mask))
    return docs.withColumn(blob, content).join(found, blob, "left").select(
        *[masked.alias(c) if c == "text" else F.col(f"`{c}`") for c in docs.columns])
