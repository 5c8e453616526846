"""Secret scans through a ledger of text blobs, with built-in SQL functions only.

Every version of every text is addressed by the hash of its content. The ledger records
which rule versions have seen which blob and what they found, so a run scans only pairs of
blob and rule version that are new, each blob once however many paths hold it, and findings
are joined back to all paths.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillkit.llm.tables import written
from tillkit.sources.storage import new_run_dir

LEDGER = ("blob binary, rules array<string>, "
          "findings array<struct<start: long, rank: int, kind: string, end: long, rule: string>>")


@dataclass(frozen=True)
class Rule:
    """Leftmost non-overlapping matches of ``pattern`` whose ``group`` has ``least`` characters.

    ``version`` changes with the rule, and makes every blob new to it.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


#: Assigned passwords and tokens, cloud access keys and long hexadecimal strings.
BASE_RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
)
#: A private key from its BEGIN to its END line. Without an END line it goes as far as long runs of base 64 and lines
#: of nothing else; line breaks may be escaped. Possessive repeats keep long keys off the matcher's stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,30}PRIVATE KEY-----"
    r"|(?:(?:[\s>\"',]|\\[rn])*+(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/=]{40,}+"
    r"|[A-Za-z0-9+/=]++(?=[\x20\t\"',]*+(?:[\r\n]|\\[rn]|\z))))*+)")
#: Secrets with a published fixed form: private keys, code host tokens and chat tokens.
MORE_RULES = (
    Rule("private_key", PRIVATE_KEY, version=2),
    Rule("code_host", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES


def _matches(rule: Rule, rank: int, text: str) -> Column:
    """Lengths around and of the matches of one rule, null where nothing matches.

    The text before a match and the match itself give its place; the last length is the
    rest of the text and has no match.
    """
    pattern = F.lit(rule.pattern)
    sizes = lambda strings: F.transform(strings, F.length)
    found = F.arrays_zip(sizes(F.split(text, rule.pattern, -1)).alias("gap"),
                         sizes(F.regexp_extract_all(text, pattern, F.lit(0))).alias("size"),
                         sizes(F.regexp_extract_all(text, pattern, F.lit(rule.group))).alias("checked"))
    row = F.struct(F.lit(rank).alias("rank"), F.lit(rule.kind).alias("kind"), F.lit(rule.key).alias("rule"),
                   F.lit(rule.least).alias("least"), found.alias("found"))
    return F.when(F.array_contains("pending", rule.key) & F.col(text).rlike(rule.pattern), row)


def scan_blobs(blobs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for ``blobs`` (blob, text, pending): what the pending rules find in each."""
    hits = (blobs.select("blob", F.explode(F.array(*[_matches(r, k, "text") for k, r in enumerate(rules)])).alias("m"))
            .where("m is not null").select("blob", "m.*").distinct())  # an id may repeat with its text
    each = hits.select("blob", "rank", "kind", "rule", "least", F.posexplode("found").alias("at", "f"))
    size = F.coalesce("f.size", F.lit(0))
    end = F.sum(F.col("f.gap") + size).over(Window.partitionBy("blob", "rank").orderBy("at"))
    return (each.withColumn("end", end).where(F.col("f.checked") >= F.col("least"))
            .groupBy("blob").agg(F.sort_array(F.collect_list(F.struct(
                (F.col("end") - size).alias("start"), "rank", "kind", "end", "rule"))).alias("findings")))


def scan_secrets(versions: DataFrame, ledger: str | None = None, rules: tuple[Rule, ...] = RULES,
                 id_col: str = "doc_id") -> DataFrame:
    """``findings`` of each row of ``versions`` (an id or path, and text), in text order.

    ``ledger`` is the folder of the ledger, which this run reads and adds to; without one
    the run keeps a ledger of its own. Starts and ends count code points, the end excluded.
    Null texts count as empty. Rows may repeat ids and texts; each gets its text's findings.
    """
    spark = versions.sparkSession
    path = ledger or new_run_dir(spark, "secret-ledger")
    empty = spark.createDataFrame([], LEDGER)
    empty.write.mode("append").parquet(path)  # makes sure there is a ledger to read
    seen = spark.read.schema(LEDGER).parquet(path)

    text = F.coalesce("text", F.lit(""))
    # A row of its own for every version, so that one of each blob can be picked for the scan.
    paths = written(versions.select(F.col(id_col), F.unhex(F.sha2(text, 256)).alias("blob"),
                                    F.xxhash64(F.col(id_col)).alias("at")), "secret-paths")
    keys = F.array(*[F.lit(r.key) for r in rules])
    known = seen.select("blob", F.explode("rules").alias("rule")).distinct().groupBy("blob").agg(
        F.collect_set("rule").alias("done"))
    pending = (paths.groupBy("blob").agg(F.min("at").alias("at")).join(known, "blob", "left")
               .withColumn("pending", F.array_except(keys, F.coalesce("done", F.array().cast("array<string>"))))
               .where(F.size("pending") > 0).select("blob", "at", "pending"))
    texts = versions.select(text.alias("text"), F.unhex(F.sha2(text, 256)).alias("blob"),
                            F.xxhash64(F.col(id_col)).alias("at"))
    fresh = texts.join(pending.hint("shuffle_hash"), ["at", "blob"])
    found = written(scan_blobs(fresh, rules), "secret-findings")
    nothing = F.array().cast(empty.schema["findings"].dataType)
    (pending.join(found, "blob", "left")
     .select("blob", F.col("pending").alias("rules"), F.coalesce("findings", nothing).alias("findings"))
     .write.mode("append").parquet(path))

    wanted = F.filter("findings", lambda f: F.array_contains(keys, f["rule"]))
    results = (spark.read.schema(LEDGER).parquet(path).where(F.size("findings") > 0)
               .select("blob", F.explode(wanted).alias("f")).distinct()
               .groupBy("blob").agg(F.sort_array(F.collect_list("f")).alias("findings")))
    return (paths.join(results, "blob", "left")
            .select(id_col, F.lower(F.hex("blob")).alias("blob"), F.coalesce("findings", nothing).alias("findings")))


def redact(text: Column, findings: Column, mark: str = "[secret]") -> Column:
    """``text`` with every found span replaced by ``mark``; overlapping spans become one."""
    start = F.struct(F.lit(1).cast("long").alias("next"), F.lit("").alias("out"))
    step = lambda done, f: F.when(f["end"] < done["next"], done).otherwise(F.struct(
        (f["end"] + 1).alias("next"),
        F.concat(done["out"], F.when(f["start"] + 1 >= done["next"], F.concat(
            text.substr(done["next"], f["start"] + 1 - done["next"]), F.lit(mark))).otherwise("")).alias("out")))
    folded = F.aggregate(findings, start, step, lambda done: F.concat(
        done["out"], text.substr(done["next"], F.length(text).cast("long"))))
    return F.when(F.size(findings) > 0, folded).otherwise(text)
