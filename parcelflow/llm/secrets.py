"""Secret scanning with a ledger of blobs already scanned.

Every version of every path is addressed by the digest of its content.  A blob
is scanned once per version of the rules, however many paths and versions hold
it; findings are kept in the ledger and joined back to all of them.  Everything
here is built from Spark SQL functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.operators.marking import free_name, marked, one_of_each
from parcelflow.session import scratch_path
from parcelflow.sinks.tables import materialize

#: Raise when a rule changes, so that known blobs are scanned again.
RULES_VERSION = 2
#: What follows the first line of a private key: all up to its last line, or if that is missing, the lines of
#: base64 (and long runs of it within a line).  Line ends may be written as ``\n``, as in JSON.
KEY_BODY = (r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]{0,40}PRIVATE KEY-----"
            r"|(?:(?:\s|\\[rn])*+(?:Proc-Type|DEK-Info):[^\r\n\\]*+)*+"
            r"(?:(?:\s|\\[rn])*+[A-Za-z0-9+/]{40,}+=*+(?:\x20(?![A-Za-z0-9+/]{40})[A-Za-z+/]*+[0-9=][A-Za-z0-9+/=]*+)?+"
            r"|\x20*+(?:[\r\n]|\\[rn])(?:\s|\\[rn])*+[A-Za-z0-9+/]++=*+(?=[\x20\t]*+(?:[\r\n\\\x22\x27]|\z)))*+)")
#: kind: (pattern, group whose length counts, least length).  A match ends where the next search begins.
RULES = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 1, 8),
    "access": (r"AKIA[A-Z0-9]{12,}", 0, 16),
    "hex": (r"[0-9a-f]{32,}", 0, 32),
    "pem": (r"-----BEGIN [A-Z ]{0,40}PRIVATE KEY-----" + KEY_BODY, 0, 1),
}
BASE_KINDS = ("assign", "access", "hex")
SPAN = "struct<start:int,kind:int,end:int>"
#: Finds that are folded into one list, and code points of the pieces that a long text is cut from.
BLOCK, PIECE = 1000, 4096


def _quoted(pattern: str) -> str:
    return "r'" + pattern.replace("'", r"\x27") + "'"


def _folded(items: str, out: str, step: str) -> str:
    """SQL that folds an array with ``step`` and gives the list it builds in ``seen.out``; ``seen.at`` starts at 0.

    Items come in blocks, each with a list of its own, so that adding one copies a block at
    most and time grows with the number of items, not its square.
    """
    none = f"cast(array() as array<{out}>)"
    return f"""flatten(flatten(transform(array({items}), found ->
        aggregate(
          transform(sequence(0, size(found) div {BLOCK}), b -> slice(found, b * {BLOCK} + 1, {BLOCK})),
          named_struct('at', 0, 'out', cast(array() as array<array<{out}>>)),
          (all, block) -> aggregate(block, named_struct('at', all.at, 'out', {none}), (seen, m) -> {step},
                                    seen -> named_struct('at', seen.at, 'out', array_append(all.out, seen.out))),
          all -> all.out))))"""


def find_spans(text: str) -> Column:
    """All spans in a text column, ordered by start and kind; ends are exclusive code points.

    Each match is zipped with its measured group and the text before it, which
    gives the matches' places.  Texts
    without a match of a rule are only searched once for it.
    """
    found = []
    for order, (pattern, group, least) in enumerate(RULES.values()):
        p = _quoted(pattern)
        matches = (f"arrays_zip(regexp_extract_all({text}, {p}, 0), regexp_extract_all({text}, {p}, {group}),"
                   f" split({text}, {p}, -1))")
        step = f"""named_struct(
            'at', seen.at + char_length(m.`2`) + coalesce(char_length(m.`0`), 0),
            'out', if(coalesce(char_length(m.`1`), 0) < {least}, seen.out,
                      array_append(seen.out, named_struct('start', seen.at + char_length(m.`2`), 'kind', {order},
                                                          'end', seen.at + char_length(m.`2`) + char_length(m.`0`)))))"""
        found.append(f"if({text} rlike {p}, {_folded(matches, SPAN, step)}, cast(array() as array<{SPAN}>))")
    return F.expr(f"array_sort(concat({', '.join(found)}))")


def without_spans(text: str, spans: str, mark: str) -> str:
    """SQL for a text with each span, or run of overlapping ones, replaced by ``mark``.

    What stays between them is cut from pieces of the text, as reaching a place in a long
    text takes as long as reading up to it.
    """
    step = """named_struct('at', greatest(seen.at, m.end),
                           'out', if(m.start < seen.at, seen.out, array_append(seen.out, named_struct('from', seen.at, 'to', m.start))))"""
    closed = f"array_append({spans}, named_struct('start', char_length({text}), 'kind', 0, 'end', char_length({text})))"
    kept = _folded(closed, "struct<from:int,to:int>", step)
    return f"""array_join(flatten(transform(array(regexp_extract_all({text}, '(?s).{{1,{PIECE}}}', 0)), pieces ->
        transform({kept}, k -> substring(
          array_join(slice(pieces, k.from div {PIECE} + 1, k.to div {PIECE} - k.from div {PIECE} + 1), ''),
          k.from % {PIECE} + 1, k.to - k.from)))), '{mark}')"""


def render(spans: str) -> str:
    """SQL for spans as ``kind:start:end``, joined by commas."""
    names = ", ".join(f"'{kind}'" for kind in RULES)
    return f"array_join(transform({spans}, s -> concat(array({names})[s.kind], ':', s.start, ':', s.end)), ',')"


def scan_versions(spark: SparkSession, versions: DataFrame,
                  ledger: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Scan what the ledger does not have yet.

    ``versions`` has ``path, content`` for every version of every path.  Returns
    ``path, blob, spans`` for each of its rows, and the ledger to keep for the
    next run: ``blob, rules_version, spans``.  Null content counts as empty.
    """
    texts = versions.select("path", F.coalesce("content", F.lit("")).alias("content"))
    texts = texts.withColumn("blob", F.sha2("content", 256))
    named = materialize(spark, texts.select("path", "blob"), scratch_path(spark, "blobs"))
    first = named.groupBy("blob").agg(F.min("path").alias("scanned"))
    if ledger is not None:
        known = ledger.where(F.col("rules_version") == RULES_VERSION)
        first = first.join(known.select("blob"), "blob", "left_anti")
    first = materialize(spark, first, scratch_path(spark, "unseen")).alias("f")
    counted = named.groupBy("path", "blob").agg(F.count("*").alias("copies")).alias("n").join(
        first, (F.col("n.blob") == F.col("f.blob")) & F.col("path").eqNullSafe(F.col("scanned")), "left").select(
        "path", "n.blob", "copies", F.col("f.blob").isNotNull().alias("stays"))
    once = one_of_each(spark, texts, ["path", "blob"], materialize(spark, counted, scratch_path(spark, "to-scan")))
    scanned = once.select("blob", F.lit(RULES_VERSION).alias("rules_version"), find_spans("content").alias("spans"))
    scanned = materialize(spark, scanned, scratch_path(spark, "scanned"))
    if ledger is not None:
        scanned = ledger.unionByName(scanned)
    current = scanned.where((F.col("rules_version") == RULES_VERSION) & (F.size("spans") > 0)).select("blob", "spans")
    found = named.join(current, "blob", "left").select(
        "path", "blob", F.coalesce("spans", F.expr(f"cast(array() as array<{SPAN}>)")).alias("spans"))
    return found, scanned


def find_secrets(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Secrets of every ``doc_id, text``: counts by kind and the places of all spans.

    One row per input row; null and empty texts have none.
    """
    found, _ = scan_versions(spark, docs.select(F.col("doc_id").alias("path"), F.col("text").alias("content")))
    base = f"filter(spans, s -> s.kind < {len(BASE_KINDS)})"
    counts = [F.expr(f"size(filter(spans, s -> s.kind = {i}))").cast("long").alias(f"n_{kind}")
              for i, kind in enumerate(BASE_KINDS)]
    return found.select(F.col("path").alias("doc_id"), *counts,
                        F.sha2(F.expr(render(base)), 256).alias("base_sha256"), F.expr(render("spans")).alias("spans"))


def redact(spark: SparkSession, docs: DataFrame, mark: str = "[secret]") -> DataFrame:
    """The same rows and columns with every secret in ``text`` replaced, and ``n_chars`` to match.

    Documents without a secret stay where they are stored; only the others are joined with their spans.
    """
    found, _ = scan_versions(spark, docs.select(F.col("doc_id").alias("path"), F.col("text").alias("content")))
    hits = found.where(F.size("spans") > 0).select(F.col("path").alias("doc_id"), "blob", "spans").distinct()
    hits = materialize(spark, hits, scratch_path(spark, "hits"))
    joined = marked(docs, ["doc_id"], hits).alias("d").join(
        hits.alias("h"), F.col("d.doc_id").eqNullSafe(F.col("h.doc_id")) & (F.sha2("d.text", 256) == F.col("h.blob")), "left")
    clean = F.expr(f"if(h.spans is null, d.text, {without_spans('d.text', 'h.spans', mark)})").alias("text")
    columns = [clean if c == "text" else F.col(f"d.`{c}`") for c in docs.columns]
    changed = joined.select(*columns, F.col("h.spans").isNotNull().alias(free_name(docs, "_changed")))
    if "n_chars" in docs.columns:
        length = F.char_length("text").cast(docs.schema["n_chars"].dataType)
        changed = changed.withColumn("n_chars", F.when(F.col(changed.columns[-1]), length).otherwise(F.col("n_chars")))
    return marked(docs, ["doc_id"], hits, found=False).unionByName(changed.select(docs.columns))
