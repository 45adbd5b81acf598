"""Quality rules whose limits follow each language and source.

Every text is measured: symbols, repeated lines, repeated word sequences. The
shares of these are summarised by a mergeable quantile sketch for each language
and source, and a text fails where a share lies far above its own group's usual
range. A text also fails fixed rules: too few words, or mostly repeated ones.
Such texts are left out of the sketches, as they would stretch the usual range.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from effectpanel.llm.stored import stored

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: Texts at which a group's own limits count as much as its language's.
EVEN_TEXTS = 50
#: Size of the sketches; quantiles are off by about 0.1% of the texts.
SKETCH_SIZE = 2000
#: A limit lies above the upper quartile by at least this many times the way from the median to there.
SPREAD = 3.0


@dataclass(frozen=True)
class Tail:
    """How far a limit reaches into a group's highest shares.

    It lies above the upper quartile by ``part`` of the way from there to the
    quantile ``top``. ``least`` is for groups where hardly any text has such a
    share, and ``most`` for those whose highest shares are the unusual texts
    themselves, as among few texts.
    """

    top: float
    part: float
    least: float
    most: float


#: Texts full of symbols are common enough to reach the 0.95 quantile themselves, so that limit stays well below it.
TAILS = {
    "symbols": Tail(0.95, 0.25, least=0.02, most=0.1),
    "lines": Tail(0.99, 1.0, least=0.1, most=0.3),
    "repeats": Tail(0.99, 1.0, least=0.05, most=0.3),
}
WORD = r"[^\x20\x09-\x0D]+"


def measure_texts(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add counts of each text.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols``;
    ``n_lines``, lines with a word; ``n_dup_lines``, those that equal an earlier one; and
    ``n_repeat_words``, words in runs of three that occur at least twice. Null
    texts have no words. All other columns and rows stay; columns already called
    like the six are replaced.
    """
    names = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words"]
    text = F.coalesce(F.col(text_col), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    counts = F.transform(
        F.array(F.regexp_extract_all(text, F.lit(WORD), F.lit(0))),
        lambda words: F.struct(
            F.size(words).alias("n_words"),
            F.length(F.array_join(words, "")).alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).alias("n_symbols"),
            _let(
                lines,
                lambda own: F.struct(
                    F.size(own).alias("all"), (F.size(own) - F.size(F.array_distinct(own))).alias("again")
                ),
            ).alias("lines"),
            _repeated_words(words).alias("n_repeat_words"),
        ),
    )
    own = docs.drop(*names)
    measured = own.withColumn("_counts", F.explode(counts))
    places = {"n_lines": "lines.all", "n_dup_lines": "lines.again"}
    return measured.select(
        *[F.col(f"`{c}`") for c in own.columns],
        *[F.col(f"_counts.{places.get(name, name)}").cast("long").alias(name) for name in names],
    )


def _let(value: Column, use) -> Column:
    """``use(value)`` with the value worked out once, also inside lambdas."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _repeated_words(words: Column) -> Column:
    """Words that lie in a run of three found twice or more.

    The runs' hashes are sorted with their places, so equal ones are neighbours;
    the places found, in order, cover three words each less what they share.
    """
    runs = F.transform(
        F.slice(words, 1, F.greatest(F.size(words) - 2, F.lit(0))),
        lambda word, i: F.xxhash64(word, F.get(words, i + 1), F.get(words, i + 2)),
    )

    def places(own: Column) -> Column:
        numbered = F.sort_array(F.transform(own, lambda run, i: F.struct(run.alias("run"), i.alias("i"))))
        return _let(
            numbered,
            lambda rows: F.filter(
                F.transform(
                    rows,
                    lambda row, k: F.when(
                        (F.get(rows, k - 1)["run"] == row["run"]) | (F.get(rows, k + 1)["run"] == row["run"]),
                        row["i"],
                    ),
                ),
                lambda i: i.isNotNull(),
            ),
        )

    def covered(at: Column) -> Column:
        steps = F.transform(
            at, lambda i, k: F.least(F.lit(3), i - F.coalesce(F.get(at, k - 1), F.lit(-3)))
        )
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    return _let(
        runs,
        lambda own: F.when(F.size(F.array_distinct(own)) == F.size(own), 0).otherwise(
            _let(F.sort_array(places(own)), covered)
        ),
    )


def judge_quality(
    docs: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source"
) -> DataFrame:
    """Add the counts of ``measure_texts``, ``base_failed`` and ``kept``.

    Rows without a language or source form groups of their own. ``kept`` is
    never null. The text is left out of the result; all other columns stay.
    """
    measured = stored(measure_texts(docs, text_col).drop(text_col), "quality-measures")
    shares = {
        "symbols": F.col("n_symbols") / F.greatest("word_chars", F.lit(1)),
        "lines": F.col("n_dup_lines") / F.greatest("n_lines", F.lit(1)),
        "repeats": F.col("n_repeat_words") / F.greatest("n_words", F.lit(1)),
    }
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words")
    )
    groups = measured.filter(~failed).groupBy(F.col(lang_col).alias("_lang"), F.col(source_col).alias("_source"))
    sketches = stored(
        groups.agg(
            F.count("*").alias("texts"),
            *[F.kll_sketch_agg_double(share, F.lit(SKETCH_SIZE)).alias(name) for name, share in shares.items()],
        ),
        "quality-sketches",
    )
    languages = sketches.groupBy(F.col("_lang").alias("_of")).agg(
        *[F.kll_merge_agg_double(name, F.lit(SKETCH_SIZE)).alias(f"all_{name}") for name in shares]
    )
    # The more texts a group has, the more its own limits count.
    own = F.col("texts") / (F.col("texts") + EVEN_TEXTS)
    limits = sketches.join(languages, F.col("_lang").eqNullSafe(F.col("_of"))).select(
        "_lang",
        "_source",
        *[
            (own * _limit(F.col(n), TAILS[n]) + (1 - own) * _limit(F.col(f"all_{n}"), TAILS[n])).alias(f"_{n}")
            for n in shares
        ],
    )
    # Groups without limits have only texts that fail the fixed rules.
    judged = measured.join(
        stored(limits, "quality-limits"),
        F.col(lang_col).eqNullSafe(F.col("_lang")) & F.col(source_col).eqNullSafe(F.col("_source")),
        "left",
    )
    unusual = F.lit(False)
    for name, share in shares.items():
        unusual = unusual | (share > F.col(f"_{name}"))
    return judged.select(
        *[F.col(f"`{c}`") for c in measured.columns],
        failed.alias("base_failed"),
        (~failed & ~unusual).alias("kept"),
    )


def _limit(sketch: Column, tail: Tail) -> Column:
    median, quartile, top = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.5, 0.75, tail.top))
    reach = F.least(F.greatest(tail.part * (top - quartile), F.lit(tail.least)), F.lit(tail.most))
    return quartile + F.greatest(SPREAD * (quartile - median), reach)
