"""Secret scans: known key formats, and strings that only a random generator writes.

Three kinds come from patterns: `assign` (a value given to a password, token or the
like), `access` (cloud access key ids) and `hex` (long lower-case hexadecimal runs).

A fourth, `random`, finds keys without a known format. Each other long run of key
characters has an alphabet: that of the smallest encoding that holds it. Three tests
ask whether its characters are drawn evenly and independently from that alphabet: a
chi-squared test of their counts, a runs test of upper and lower halves of the
alphabet, and the correlation of neighbours. Fisher's method joins the three p-values.

Random strings have p-values spread evenly from 0 to 1, while those of names, paths
and words pile up near 0. So the strings with p over 0.5 tell how many random ones
there are below it, and the rest below it is ordinary text. For each class of lengths,
since long strings are told apart more surely, the scan accepts p-values from the
lowest level on at which ordinary text makes up at most a set share.

All of this is built-in column functions. Nothing is shuffled but the counts of
p-values by class and level, at most a few hundred rows. Where a class has too few strings to
tell, a low fixed level is used, which about 97 in 100 random keys reach.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASSIGN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]+"
HEX = r"[0-9a-f]+"
LEAST_VALUE, LEAST_ACCESS, LEAST_HEX = 12, 18, 16
KINDS = ("assign", "access", "hex", "random")

LEAST_RANDOM = 20
CANDIDATE = rf"[A-Za-z0-9+/_-]{{{LEAST_RANDOM},}}"
#: Encodings from the smallest alphabet to the largest; a string belongs to the first that holds it.
ALPHABETS = {
    "hex": "0123456789ABCDEF",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "base36": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64url": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
LEVELS = 20
FEW = 20  # strings of a length class, below which the highest p-values can't tell how many are random
LEVEL_OF_FEW = 0.01
FALSE_SHARE = 0.05
_BLOCK = 256


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda a, b: a + b)


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """An expression that uses a value often but works it out only once."""
    return F.transform(F.array(value), use)[0]


def _blocks(lengths: Column) -> Column:
    """Sums of each _BLOCK lengths."""
    return F.transform(F.sequence(F.lit(0), F.floor(F.size(lengths) / _BLOCK).cast("int")), lambda b: _total(F.slice(lengths, b * _BLOCK + 1, _BLOCK)))


def _running_total(lengths: Column, blocks: Column, i: Column) -> Column:
    """Sum of the first i lengths. Whole blocks are added up already, so long texts with many matches stay quick."""
    block = F.floor(i / _BLOCK).cast("int")
    return _total(F.slice(blocks, F.lit(1), block)) + _total(F.slice(lengths, block * _BLOCK + 1, i % _BLOCK))


def _matches(text: Column, pattern: str, kind: str) -> Column:
    """All leftmost matches that do not overlap, as structs of start, end, kind and string."""

    def spans(found: Column) -> Column:
        gaps = F.slice(F.split(text, pattern, -1), F.lit(1), F.size(found))
        return _once(F.zip_with(gaps, found, lambda gap, match: F.length(gap) + F.length(match)), lambda lengths: _once(_blocks(lengths), lambda blocks: placed(found, lengths, blocks)))

    def placed(found: Column, lengths: Column, blocks: Column) -> Column:
        def span(match: Column, i: Column) -> Column:
            end = _running_total(lengths, blocks, i + 1)
            return _once(end, lambda end: F.struct((end - F.length(match)).alias("start"), end.alias("end"), F.lit(KINDS.index(kind)).alias("kind"), match.alias("string")))

        return F.transform(found, span)

    return F.when(text.rlike(pattern), _once(F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), spans)).otherwise(F.array().cast("array<struct<start:int,end:int,kind:int,string:string>>"))


def base_spans(text: Column) -> Column:
    """Spans of the three known formats; matches that are too short are dropped after matching."""
    value = lambda s: F.regexp_extract(s["string"], ASSIGN, 2)
    return F.concat(
        F.filter(_matches(text, ASSIGN, "assign"), lambda s: F.length(value(s)) >= LEAST_VALUE),
        F.filter(_matches(text, ACCESS, "access"), lambda s: F.length(s["string"]) >= LEAST_ACCESS),
        # Runs of a single class are as long as they can be, so the least length can stand in the pattern.
        _matches(text, HEX[:-1] + f"{{{LEAST_HEX},}}", "hex"),
    )


def _alphabet(string: Column) -> Column:
    """The characters of the string's encoding.

    Null for strings of letters only, which these tests can't tell from long words, for numbers, for paths and names in one
    case, and for lower-case hexadecimal runs, which are a known format.
    """
    mixed = string.rlike("[0-9]") & string.rlike("[A-Za-z]") & ~string.rlike("^[0-9a-f]+$")
    return (
        F.when(~mixed, None)
        .when(string.rlike("^[0-9A-F]+$"), F.lit(ALPHABETS["hex"]))
        .when(string.rlike("^[A-Z2-7]+$"), F.lit(ALPHABETS["base32"]))
        .when(string.rlike("^[A-Z0-9]+$"), F.lit(ALPHABETS["base36"]))
        .when(string.rlike("^[a-z2-7]+$"), F.lit(ALPHABETS["base32"].lower()))
        .when(string.rlike("^[a-z0-9]+$"), F.lit(ALPHABETS["base36"].lower()))
        .when(~string.rlike("[a-z]") | ~string.rlike("[A-Z]"), None)
        .when(string.rlike("^[A-Za-z0-9+/]+$"), F.lit(ALPHABETS["base64"]))
        .when(string.rlike("^[A-Za-z0-9_-]+$"), F.lit(ALPHABETS["base64url"]))
    )


def _upper_tail(z: Column) -> Column:
    """Probability that a standard normal number exceeds z, by a logistic curve within 0.0002."""
    return F.greatest(1 / (1 + F.exp(1.5976 * z + 0.07056 * z * z * z)), F.lit(1e-12))


def randomness(string: Column) -> Column:
    """Joint p-value of the three tests that the string is random in its encoding; null where it has none."""
    return _once(_alphabet(string), lambda alphabet: _joint_p_value(string, alphabet))


def _joint_p_value(string: Column, alphabet: Column) -> Column:
    letters = F.length(alphabet).cast("double")
    n = F.length(string).cast("double")
    at = F.transform(F.split(string, ""), lambda c: F.instr(alphabet, c) - 1)
    # The squares of all letters' counts add up to the sum, over the characters, of how often each occurs.
    squares = F.aggregate(F.split(string, ""), F.lit(0.0), lambda a, c: a + n - F.length(F.replace(string, c, F.lit(""))))
    uneven = (squares * letters / n - n - (letters - 1)) / F.sqrt(2 * (letters - 1) * (n - 1) / n)
    pairs = F.zip_with(F.slice(at, F.lit(1), F.size(at) - 1), F.slice(at, F.lit(2), F.size(at) - 1), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    changes = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + ((p["a"] * 2 < letters) != (p["b"] * 2 < letters)).cast("double"))
    runs = (changes - (n - 1) / 2) / (F.sqrt(n - 1) / 2)
    middle, variance = (letters - 1) / 2, (letters * letters - 1) / 12
    serial = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - middle) * (p["b"] - middle)) / variance / F.sqrt(n - 1)
    half = -(F.log(_upper_tail(uneven)) + F.log(2 * _upper_tail(F.abs(runs))) + F.log(2 * _upper_tail(F.abs(serial))))
    half = F.greatest(half, F.lit(0.0))
    return F.when(letters.isNotNull(), F.exp(-half) * (1 + half + half * half / 2))


def _length_class(string: Column) -> Column:
    return F.floor(F.log2(F.length(string))).cast("int")


def random_levels(docs: DataFrame, text_column: str = "text", false_share: float = FALSE_SHARE) -> dict[int, float]:
    """For each class of lengths, the least p-value at which a string counts as random.

    Every string of the corpus is tested. A class of FEW strings or more, none of them over p 0.5, accepts none.
    """
    strings = docs.select(F.explode(F.regexp_extract_all(F.col(text_column), F.lit(CANDIDATE), F.lit(0))).alias("string"))
    counts = (
        strings.select(_length_class(F.col("string")).alias("length"), F.floor(randomness(F.col("string")) * LEVELS).alias("level"))
        .where(F.col("level").isNotNull())
        .groupBy("length", F.least("level", F.lit(LEVELS - 1)).alias("level"))
        .count()
        .collect()  # at most LEVELS rows for each power of two that a length can reach
    )
    levels = {}
    for length in {r["length"] for r in counts}:
        over = [sum(r["count"] for r in counts if r["length"] == length and r["level"] >= level) for level in range(LEVELS + 1)]
        if over[0] < FEW:
            levels[length] = LEVEL_OF_FEW
            continue
        for level in range(LEVELS // 2 + 1):
            truly_random = 2 * over[LEVELS // 2] * (1 - level / LEVELS)
            if over[LEVELS // 2] and over[level] - truly_random <= false_share * over[level]:
                levels[length] = level / LEVELS
                break
    return levels


def secret_spans(text: Column, levels: dict[int, float]) -> Column:
    """All spans of a text in order of start, then kind; a random string that touches a known format is left out."""
    text = F.coalesce(text, F.lit(""))
    if not levels:
        return F.array_sort(base_spans(text))
    least = F.create_map(*[F.lit(x) for pair in levels.items() for x in pair])
    accepted = F.filter(_matches(text, CANDIDATE, "random"), lambda s: F.coalesce(randomness(s["string"]) >= F.try_element_at(least, _length_class(s["string"])), F.lit(False)))
    apart = lambda base: F.filter(accepted, lambda s: ~F.exists(base, lambda b: (b["start"] < s["end"]) & (s["start"] < b["end"])))
    return _once(base_spans(text), lambda base: F.array_sort(F.concat(base, apart(base))))


def _written(spans: Column) -> Column:
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def scan_secrets(docs: DataFrame, text_column: str = "text", false_share: float = FALSE_SHARE) -> DataFrame:
    """The documents with a column `secrets`: an array of start, end (exclusive, in characters), kind and string.

    Null and empty texts have an empty array. Repeated rows are scanned alike.
    """
    return docs.withColumn("secrets", secret_spans(F.col(text_column), random_levels(docs, text_column, false_share)))


def redact_secrets(docs: DataFrame, text_column: str = "text", mark: str = "[secret]") -> DataFrame:
    """The documents with each secret, or group of overlapping ones, replaced by a mark; other columns stay."""
    text = F.col(text_column)
    start = F.struct(F.lit(0).alias("end"), F.lit("").alias("text"))

    def cut(done: Column, s: Column) -> Column:
        gap = F.substring(text, done["end"] + 1, s["start"] - done["end"])
        return F.struct(F.greatest(done["end"], s["end"]).alias("end"), F.when((s["start"] < done["end"]) & (done["end"] > 0), done["text"]).otherwise(F.concat(done["text"], gap, F.lit(mark))).alias("text"))

    rest = lambda done: F.concat(done["text"], F.substring(text, done["end"] + 1, F.length(text)))
    redacted = _once(secret_spans(text, random_levels(docs, text_column)), lambda spans: F.when(F.size(spans) > 0, F.aggregate(spans, start, cut, rest)).otherwise(text))
    return docs.withColumn(text_column, redacted)


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known formats, their digest, and all spans as kind:start:end."""
    docs = scan_secrets(spark.read.parquet(f"{source_dir}/documents.parquet"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == KINDS.index(kind))).cast("long")
    base = F.filter("secrets", lambda s: s["kind"] < KINDS.index("random"))
    return docs.select(
        "doc_id", *[count(k).alias(f"n_{k}") for k in KINDS[:3]], F.sha2(_written(base).cast("binary"), 256).alias("base_sha256"), _written(F.col("secrets")).alias("spans"), count("random").alias("n_random")
    )
