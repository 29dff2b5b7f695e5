"""Judge text quality by how far a document's characters and common words lie from its language's.

Each document gets two histograms: character classes, and a fixed list of very common words. The
references are the mean histograms of the documents in the same language that are neither short nor
repetitive; each counts alike, so a few huge texts can't shift them. A document is kept if
both Jensen-Shannon distances to its reference are small; a short text, whose histograms are mostly
chance, is allowed more. Only built-in SQL functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwheel.llm.frames import let, read_table, stored

SPACES = "\t\n\x0b\f\r "  # ASCII white space, which separates words
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50  # fewer words are rejected
MAX_REPEATED_PERCENT = 50  # of words inside repeated three-word windows
MAX_CHAR_DIVERGENCE = 0.06  # squared Jensen-Shannon distances, in bits, beyond what chance explains
MAX_WORD_DIVERGENCE = 0.07
CHAR_CLASSES = (r"\p{Ll}", r"\p{Lu}", r"\p{Nd}", r"[.,;:!?'\"()-]", r"[#*$%&|<>{}\[\]=_\\/+^~@]")

# The most common words of English, German, French and Spanish.
COMMON_WORDS = tuple(dict.fromkeys((
    "the of and to a in is that it was for on with as be at by this "
    "der die und den von zu das mit sich des auf für ist im dem nicht ein eine "
    "de la le et les des en un du une que est pour qui dans par plus pas "
    "el los se del las con no una su al lo como más pero sus"
).split()))


def words_of(text: Column) -> Column:
    """The words of a text, split at ASCII white space; empty for a blank text."""
    bare = F.btrim(text, F.lit(SPACES))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, r"[\x20\x09-\x0D]+"))


def repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice in the text."""
    def windows(w: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.size(w) - 3), lambda i: F.struct(
            F.xxhash64(F.get(w, i), F.get(w, i + 1), F.get(w, i + 2)).alias("hash"), i.alias("at")))

    def repeats(found: Column) -> Column:
        return F.filter(F.transform(found, lambda one, i: F.when(
            (one["hash"] == F.get(found, i + 1)["hash"]) | (one["hash"] == F.get(found, i - 1)["hash"]), one["at"])),
            lambda at: at.isNotNull())

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(3), F.coalesce(F.get(starts, i + 1) - at, F.lit(3))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    def count(found: Column) -> Column:
        hashes = found["hash"]
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), 0).otherwise(
            let(F.sort_array(found), lambda ordered: let(F.array_sort(repeats(ordered)), covered)))

    return let(words, lambda w: F.when(F.size(w) < 3, 0).otherwise(let(windows(w), count)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add word, symbol and repetition counts and the two histograms to every row.

    Adds n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words, char_counts and word_counts,
    replacing input columns of those names. A null text counts as empty.
    """
    value = F.coalesce(F.col(text), F.lit(""))
    length = F.char_length(value)

    def without(chars: str) -> Column:
        return length - F.char_length(F.translate(value, chars, ""))

    def word_histogram(words: Column) -> Column:
        common = F.filter(F.transform(words, F.lower), lambda word: word.isin(*COMMON_WORDS))
        return let(common, lambda c: F.array(
            F.size(words) - F.size(c), *[F.size(c) - F.size(F.array_remove(c, word)) for word in COMMON_WORDS]))

    lines = F.filter(F.split(value, "\n"), lambda line: F.btrim(line, F.lit(SPACES)) != "")
    classes = [length - F.char_length(F.regexp_replace(value, f"{chars}+", "")) for chars in CHAR_CLASSES]
    return (docs.withColumn("__words", words_of(value))
            .withColumns({
                "n_words": F.size("__words").cast("long"),
                "word_chars": (length - without(SPACES)).cast("long"),
                "n_symbols": without(SYMBOLS).cast("long"),
                "n_dup_lines": let(lines, lambda found: F.size(found) - F.size(F.array_distinct(found))).cast("long"),
                "n_repeat_words": repeated_words(F.col("__words")).cast("long"),
                "char_counts": F.array(*classes),
                "word_counts": let(F.col("__words"), word_histogram),
            }).drop("__words"))


def divergence(counts: Column, reference: Column) -> Column:
    """Squared Jensen-Shannon distance of two histograms, in bits, less what a sample of this size shows by chance.

    Null where either histogram is empty.
    """
    def total(bins: Column) -> Column:
        return F.aggregate(bins, F.lit(0.0), lambda sum_, count: sum_ + count)

    def part(share: Column, middle: Column) -> Column:
        return F.when(share > 0, share * F.log2(share / middle)).otherwise(0.0)

    def compare(sums: Column) -> Column:
        def one(count: Column, other: Column) -> Column:
            return let(F.struct((count / sums["n"]).alias("p"), (other / sums["m"]).alias("q")), lambda s: (
                part(s["p"], (s["p"] + s["q"]) / 2) + part(s["q"], (s["p"] + s["q"]) / 2)) / 2)

        occupied = F.size(F.filter(counts, lambda count: count > 0))
        chance = (occupied - 1) / (sums["n"] * 5.545)  # 8 ln 2
        return F.when((sums["n"] > 0) & (sums["m"] > 0), total(F.zip_with(counts, reference, one)) - chance)

    return let(F.struct(total(counts).alias("n"), total(reference).alias("m")), compare)


def base_failed() -> Column:
    """Whether a measured document is too short or too repetitive."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def language_references(measured: DataFrame) -> DataFrame:
    """(lang, char_reference, word_reference): the summed shares of each bin in a language's documents; null is a language.

    Documents that fail the base rules don't count. Shares are whole millionths, so that sums don't depend on their order.
    """
    def shares(counts: str) -> Column:
        total = F.aggregate(counts, F.lit(0).cast("long"), lambda sum_, count: sum_ + count)
        return let(F.greatest(total, F.lit(1)), lambda n: F.transform(counts, lambda count: F.round(count * 1e6 / n).cast("long")))

    bins = F.concat(shares("char_counts"), shares("word_counts"))
    pooled = (measured.where(~base_failed()).select("lang", F.posexplode(bins).alias("bin", "count"))
              .groupBy("lang", "bin").agg(F.sum("count").alias("count"))
              .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("bin", "count")))["count"].cast("array<double>").alias("all")))
    split = len(CHAR_CLASSES)
    return pooled.select("lang", F.slice("all", 1, split).alias("char_reference"),
                         F.slice("all", split + 1, len(COMMON_WORDS) + 1).alias("word_reference"))


def judge(measured: DataFrame, references: DataFrame) -> DataFrame:
    """Add char_divergence, word_divergence, base_failed and kept to measured documents."""
    refs = references.withColumnRenamed("lang", "__lang")
    return (measured.join(refs, F.col("lang").eqNullSafe(F.col("__lang")), "left")
            .withColumns({
                "char_divergence": divergence(F.col("char_counts"), F.col("char_reference")),
                "word_divergence": divergence(F.col("word_counts"), F.col("word_reference")),
                "base_failed": base_failed(),
            })
            .withColumn("kept", ~F.col("base_failed")
                        & (F.coalesce("char_divergence", F.lit(0.0)) <= MAX_CHAR_DIVERGENCE)
                        & (F.coalesce("word_divergence", F.lit(0.0)) <= MAX_WORD_DIVERGENCE))
            .drop("__lang", "char_reference", "word_reference"))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality figures of every document and whether it is kept."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "lang", "text")
    measured = stored(measure(docs).drop("text"), "quality")
    return judge(measured, language_references(measured)).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "char_divergence", "word_divergence")
