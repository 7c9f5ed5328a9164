"""Find and mask secrets in versioned texts, with DataFrame functions only.

Texts are stored by content: every distinct text is a blob, named by its SHA-256.  A ledger
keeps what each blob held under each version of the rules, so a run scans only the pairs it
has not seen, and findings join back to every row that has the text.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickbars.llm.common import unused
from tickbars.session import scratch_path
from tickbars.sources.fs import exists

RULES_VERSION = "2"


@dataclass(frozen=True)
class Rule:
    """``guard`` is a cheap test that any text with a finding passes; ``value`` the group that must
    have ``least`` characters."""

    kind: str
    pattern: str
    guard: str
    value: int = 0
    least: int = 1


#: A PEM key from its first line through its last.  Where the last line is missing: through the
#: headers and base64 that follow, be they on lines, on one line or in quoted strings.  Loops are
#: possessive, so a long text needs no deep stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"(?:[^-]++|-(?!----(?:BEGIN|END) ))*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:"
    r"""(?:[\s"'+/>#*|,]|\\[nrt])*+"""
    r"(?:(?:Proc-Type|DEK-Info):\x20*[A-Za-z0-9,-]++|[A-Za-z0-9+/=]{40,}+|(?<=[A-Za-z0-9+/=]{40}\x20)[A-Za-z0-9+/=]++)"
    # a shorter run counts if it is all of its line
    r"""|["'+\x20\t]*+(?:\r?\n|(?:\\r)?\\n)["'+/>#*|\x20\t]*+[A-Za-z0-9+/=]++(?=["\\]|[\x20\t]*+(?:[\r\n]|\z))"""
    r")*+)"
)

#: In the order in which findings with the same start are listed.
RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]""",
        value=2,
        least=12,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", r"AKIA", least=18),
    Rule("hex", r"[0-9a-f]{16,}", r"[0-9a-f]{16}"),
    Rule("private_key", PRIVATE_KEY, r"-----BEGIN"),
    Rule("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", r"eyJ"),
)
SPANS = "array<struct<start:int,place:int,kind:string,end:int>>"


def _spans(text: Column, rule: Rule, place: int) -> Column:
    """Leftmost non-overlapping matches of one rule, in code points, end exclusive."""
    whole = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    value = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.value)) if rule.value else whole
    # the texts between matches give their places
    steps = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(whole, F.length).alias("size"),
        F.transform(value, F.length).alias("value"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("found"))

    def step(state: Column, x: Column) -> Column:
        begin = state["at"] + x["gap"]
        end = begin + F.coalesce(x["size"], F.lit(0))
        span = F.struct(
            begin.alias("start"), F.lit(place).alias("place"), F.lit(rule.kind).alias("kind"), end.alias("end")
        )
        return F.struct(
            end.alias("at"),
            F.when(x["value"] >= rule.least, F.concat(state["found"], F.array(span)))
            .otherwise(state["found"])
            .alias("found"),
        )

    found = F.aggregate(steps, start, step, lambda s: s["found"])
    guard = text.rlike(rule.guard) if set(rule.guard) & set("[(") else text.contains(rule.guard)
    return F.when(guard, found).otherwise(F.array().cast(SPANS))


def secret_spans(text: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """All findings in a text, by start and then by rule."""
    return F.sort_array(F.concat(*[_spans(text, rule, i) for i, rule in enumerate(rules)]))


def _blob(text: Column) -> Column:
    return F.unhex(F.sha2(F.coalesce(text, F.lit("")), 256))


def scan_new_blobs(
    texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, version: str = RULES_VERSION
) -> DataFrame:
    """Scan the distinct texts that ``ledger`` has not seen under this rule version; return all it knows of them.

    ``texts`` has a column ``text``; the result has ``blob`` and ``spans``, one row per blob
    with findings.  The ledger is a Parquet folder that grows by one row per new blob.
    """
    spark = texts.sparkSession
    blobs = texts.select(_blob(F.col("text")).alias("blob"), F.coalesce("text", F.lit("")).alias("text"))
    if exists(spark, ledger):
        seen = spark.read.parquet(ledger).filter(F.col("rules") == version).select("blob")
        blobs = blobs.join(seen, "blob", "left_anti")
    found = blobs.dropDuplicates(["blob"]).select(
        "blob", F.lit(version).alias("rules"), secret_spans(F.col("text"), rules).alias("spans")
    )
    found.write.mode("append").parquet(ledger)
    known = spark.read.parquet(ledger).filter((F.col("rules") == version) & (F.size("spans") > 0))
    return known.select("blob", "spans").dropDuplicates(["blob"])


def _with_spans(docs: DataFrame, ledger: str | None, column: str = "found", **rules) -> DataFrame:
    """``docs`` with struct ``column`` (null: nothing found); its other columns as they were."""
    ledger = ledger or scratch_path(docs.sparkSession, "ledger")
    known = scan_new_blobs(docs, ledger, **rules).select(F.struct("*").alias(column))
    return docs.join(known, _blob(docs["text"]) == F.col(f"{column}.blob"), "left")


def _listed(spans: Column) -> Column:
    return F.concat_ws(
        ",",
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
    )


def _of_kinds(*kinds: str):
    return lambda span: span["kind"].isin(*kinds)


def find_secrets(
    docs: DataFrame, ledger: str | None = None, base: tuple[str, ...] = ("assign", "access", "hex")
) -> DataFrame:
    """Per row of ``docs`` (``doc_id``, ``text``): findings per base kind, a digest of those, and all spans.

    Spans read ``kind:start:end``, joined by commas.  A null text is empty.  Repeated rows
    each get their row.  Without ``ledger`` a new one is kept for this run.  Other columns are
    not read.
    """
    found = _with_spans(docs.select("doc_id", "text"), ledger)
    spans = F.coalesce(F.col("found.spans"), F.array().cast(SPANS))
    return found.select("doc_id", spans.alias("spans")).select(
        "doc_id",
        *[
            F.size(F.filter("spans", _of_kinds(kind))).cast("long").alias(f"n_{kind}")
            for kind in base
        ],
        F.sha2(_listed(F.filter("spans", _of_kinds(*base))), 256).alias("base_sha256"),
        _listed(F.col("spans")).alias("spans"),
    )


def mask_secrets(docs: DataFrame, ledger: str | None = None, mask: str = "[secret]") -> DataFrame:
    """``docs`` with every finding in ``text`` replaced by ``mask``; overlapping findings become one."""
    column = unused(docs, "found")
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))

    def step(state: Column, s: Column) -> Column:
        text, at = F.col("text"), state["at"]
        before = F.concat(state["out"], F.substring(text, at + 1, s["start"] - at), F.lit(mask))
        return F.struct(
            F.greatest(at, s["end"]).alias("at"),
            F.when(s["start"] >= at, before).otherwise(state["out"]).alias("out"),
        )

    clean = F.aggregate(
        f"{column}.spans",
        start,
        step,
        lambda s: F.concat(s["out"], F.substring(F.col("text"), s["at"] + 1, F.length("text"))),
    )
    found = _with_spans(docs, ledger, column)
    text = F.when(F.col(column).isNotNull(), clean).otherwise(F.col("text"))
    return found.withColumn("text", text).select(docs.columns)
