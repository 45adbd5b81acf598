"""Secrets in texts, and weaker credentials that are only evident together.

Some patterns are secrets by themselves: assignments to names like ``token``,
cloud access keys and long hexadecimal numbers. Others are weak: a user name, an
address, or a short value called ``key`` means little alone. Weak ones are
reported only where complementary parts lie within one scope of the text: a
secret with an identifier or an endpoint. A URL with a password in it is both.
The parts of each text are joined by the stretch of text that they lie in, so a
part meets only those nearby.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from effectpanel.llm.bloom import join_few
from effectpanel.llm.stored import stored

#: Parts of one credential lie at most so many characters apart.
SCOPE = 200

#: Where a name begins, be it a word of its own or the last one of a name like
#: ``db_user``, ``x-auth`` or ``accessKey``.
NAME_START = r"(?:(?<![\p{L}\p{N}])|(?-i:(?<=[a-z0-9])(?=[A-Z])))"
SCHEME = r"\b(?:jdbc:)?[a-z][a-z0-9+.-]{0,30}://"


@dataclass(frozen=True)
class Kind:
    """A pattern, the part it plays, and the least length of one of its groups."""

    name: str
    part: str
    pattern: str
    group: int = 0
    least: int = 0
    weak: bool = False


KINDS = (
    Kind(
        "assign",
        "secret",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=12,
    ),
    Kind("access", "identifier", r"AKIA[A-Z0-9]+", least=18),
    # A run is matched whole, so asking for sixteen at once finds the same spans as sorting out later.
    Kind("hex", "secret", r"[0-9a-f]{16,}"),
    Kind(
        "weak_secret",
        "secret",
        rf"""(?i)(?:password|passwd|secret|token|api_?key|{NAME_START}(?:pass|pwd|key|auth|credential)s?)"""
        r"""["']?\x20*[:=]\x20*["']?[^\s"'&;,<>]{6,}""",
        weak=True,
    ),
    Kind(
        "identifier",
        "identifier",
        rf"""(?i){NAME_START}(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?([\w.@-]+)""",
        group=1,
        least=3,
        weak=True,
    ),
    Kind("endpoint", "endpoint", rf"(?i){SCHEME}[\w.:@-]+", weak=True),
    Kind("url_login", "secret", rf"""(?i){SCHEME}[^\s/?#:@"'<>]*:[^\s/?#"'<>]+@""", weak=True),
)


def find_secrets(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE
) -> DataFrame:
    """The reported spans of all texts, one row each.

    Returns ``id_col``, ``kind``, ``start`` and ``end`` (in characters, the end
    excluded), ``weak``, and the same places in bytes. Null and empty texts have no spans. Rows that repeat
    an id are reported as one text would be, each span once; spans of rows without an
    id come without one, and their weak parts are not reported. Other columns
    are ignored.
    """
    spans = stored(_parts(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))), "secret-parts")

    stretch = F.floor(F.col("start") / scope)
    near = spans.select("id", "part", "start", F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("at"))
    weak = spans.filter("weak").withColumn("at", stretch)
    w, n = weak.alias("w"), near.alias("n")
    together = (
        (F.col("w.id") == F.col("n.id"))
        & (F.col("w.at") == F.col("n.at"))
        & ((F.col("w.part") == "secret") != (F.col("n.part") == "secret"))
        & (F.abs(F.col("w.start") - F.col("n.start")) <= scope)
    )
    linked = w.join(n, together, "left_semi").drop("at")
    reported = spans.filter("NOT weak").unionByName(linked)
    return reported.select(F.col("id").alias(id_col), "kind", "start", "end", "weak", "first_byte", "last_byte")


def _parts(texts: DataFrame) -> DataFrame:
    """Every span of every kind; one that fits patterns of either strength counts once, as the stronger."""
    kinds = F.array(*[_matches(F.col("text"), k) for k in KINDS])
    rows = texts.withColumn("row", F.monotonically_increasing_id()).select("row", "id", F.explode(kinds).alias("of"))
    found = rows.select("row", "id", "of.kind", "of.part", "of.weak", F.posexplode("of.matches").alias("at", "match"))
    so_far = Window.partitionBy("row", "kind").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    end, last_byte = (F.sum(F.col(f"match.{gap}") + F.col(f"match.{size}")).over(so_far).cast("int")
                      for gap, size in (("gap", "size"), ("gap_bytes", "size_bytes")))
    placed = found.withColumns({"end": end, "last_byte": last_byte}).filter("match.counts").withColumns(
        {"start": F.col("end") - F.col("match.size"), "first_byte": F.col("last_byte") - F.col("match.size_bytes")}
    )
    spans = placed.groupBy("id", "part", "start", "end").agg(
        F.min(F.struct("weak", "kind", "first_byte", "last_byte")).alias("as")
    )
    return spans.select("id", "part", "start", "end", "as.*")


def _matches(text: Column, kind: Kind) -> Column:
    """The matches of one kind, leftmost first and not overlapping, with the gap before each.

    What a pattern leaves between its matches gives their places. A match whose
    group is too short doesn't count, but the text it covers is not searched again.
    """
    matches = F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0))
    lengths = F.arrays_zip(F.split(text, kind.pattern, -1).alias("gap"), matches.alias("match"))
    measured = F.transform(
        F.filter(lengths, lambda m: m["match"].isNotNull()),
        lambda m: F.struct(
            F.length(m["gap"]).alias("gap"),
            F.length(m["match"]).alias("size"),
            F.octet_length(m["gap"]).alias("gap_bytes"),
            F.octet_length(m["match"]).alias("size_bytes"),
            (F.length(F.regexp_extract(m["match"], kind.pattern, kind.group)) >= kind.least).alias("counts"),
        ),
    )
    return F.struct(
        F.lit(kind.name).alias("kind"),
        F.lit(kind.part).alias("part"),
        F.lit(kind.weak).alias("weak"),
        F.when(text.rlike(kind.pattern), measured).alias("matches"),
    )


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "[SECRET]") -> DataFrame:
    """The documents with every reported span replaced by ``mask``.

    All rows and columns stay. Overlapping spans are replaced as one. Spans belong to
    texts, not to ids, so rows without an id or with a repeated one are masked as well.
    """
    keyed = docs.withColumn("_text", F.md5(text_col))
    spans = find_secrets(keyed, "_text", text_col).select("_text", "first_byte", "last_byte").distinct()
    before = Window.partitionBy("_text").orderBy("first_byte", "last_byte").rowsBetween(Window.unboundedPreceding, -1)
    spans = spans.withColumn("kept_from", F.coalesce(F.max("last_byte").over(before), F.lit(0)))
    gap = F.when(F.col("first_byte") >= F.col("kept_from"), F.struct("kept_from", "first_byte"))
    gaps = spans.groupBy("_text").agg(F.array_sort(F.collect_list(gap)).alias("_gaps"), F.max("last_byte").alias("_rest"))

    def cut(raw: Column) -> Column:
        kept = F.transform(
            "_gaps", lambda g: F.substring(raw, g["kept_from"] + 1, g["first_byte"] - g["kept_from"]).cast("string")
        )
        rest = F.substring(raw, F.col("_rest") + 1, F.octet_length(raw)).cast("string")
        return F.array_join(F.concat(kept, F.array(rest)), mask)

    joined = join_few(keyed, stored(gaps, "secret-gaps"), "_text")
    # The bytes of a text are taken once, however many spans it has.
    masked = F.transform(F.array(F.col(text_col).cast("binary")), cut)[0]
    new = F.when(F.col("_gaps").isNull(), F.col(text_col)).otherwise(masked)
    return joined.select(*[new.alias(c) if c == text_col else F.col(f"`{c}`") for c in docs.columns])
