"""Secrets in texts: known forms, and strings that look random.

Three patterns find secrets of known form.  Any other long run of code
characters is put to a battery of randomness tests for the encoding that its
characters suggest: its symbols should be spread evenly over the alphabet (the
chi-squared test), high and low symbols should alternate as often as chance has
it (the runs test), and neighbours should not predict each other (serial
correlation).

A string that passes can still be ordinary text, the shorter the likelier.
So its symbols are also weighed against those of words, names and numbers: the
ratio of both likelihoods bounds the chance that such text looks this random,
and the Benjamini-Hochberg procedure bounds the share of false finds among a
text's candidates.

Everything is built from Spark's own functions and needs no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from citeflow.llm.native import let, matches, replace_matches, total

ASSIGNMENT = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{14,}"
HEX_KEY = r"[0-9a-f]{16,}"
#: Candidates for the randomness tests.
CODE_RUN = r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{20,}+"

KINDS = ("assign", "access", "hex", "random")
LEAST_ASSIGNED = 12
FALSE_DISCOVERIES = 0.01

#: Characters that suggest an encoding, and its symbols in numeric order; the first that fits counts.
ENCODINGS = [
    ("^[0-9a-f]+$", "0123456789abcdef"),
    ("^[0-9A-F]+$", "0123456789ABCDEF"),
    ("^[A-Z2-7]+$", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"),
    ("^[0-9a-z]+$", "0123456789abcdefghijklmnopqrstuvwxyz"),
    ("", "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/-_"),
]

#: Per cent of the letters a to z in English text.
LETTER_PERCENT = [8.2, 1.5, 2.8, 4.3, 12.7, 2.2, 2.0, 6.1, 7.0, 0.15, 0.77, 4.0, 2.4, 6.7, 7.5, 1.9, 0.095, 6.0, 6.3, 9.1, 2.8, 0.98, 2.4, 0.15, 2.0, 0.074]
#: Chance that in names and numbers a symbol is of the same kind as the one before, and of any one other kind.
SAME_KIND, OTHER_KIND = 0.85, 0.05
#: Standard errors beyond which a test rejects randomness; symbol counts of short strings scatter more.
NOT_RANDOM = 3.3
NOT_EVEN = 6.0


def _symbols(token: Column) -> Column:
    chosen = F.lit(ENCODINGS[-1][1])
    for pattern, symbols in ENCODINGS[-2::-1]:
        chosen = F.when(token.rlike(pattern), F.lit(symbols)).otherwise(chosen)
    return chosen


def _is_even(token: Column, symbols: Column) -> Column:
    """Whether the chi-squared test lets the symbols pass as drawn evenly from the alphabet."""
    n, size = F.length(token).cast("double"), F.length(symbols).cast("double")
    counts = F.transform(F.array_distinct(F.split(token, "")), lambda c: (F.length(token) - F.length(F.replace(token, c))).cast("double"))
    statistic = F.aggregate(counts, F.lit(0.0), lambda a, c: a + c * c) * size / n - n
    return (statistic - (size - 1)) <= NOT_EVEN * F.sqrt(2 * (size - 1))


def _chance_in_text(token: Column, symbols: Column) -> Column:
    """A bound on the chance that ordinary text fits the alphabet's even distribution as well as this string does."""
    letters = F.array(*(F.lit(math.log(percent / 100)) for percent in LETTER_PERCENT))

    def kind(c: Column) -> Column:
        return F.when(c.rlike("[a-z]"), 1).when(c.rlike("[A-Z]"), 2).when(c.rlike("[0-9]"), 3).otherwise(4)

    def symbol(c: Column) -> Column:
        place = F.instr(F.lit("abcdefghijklmnopqrstuvwxyz"), F.lower(c))
        likely = F.when(place > 0, F.get(letters, place - 1)).otherwise(math.log(1 / 10))
        return F.struct(kind(c).alias("kind"), likely.alias("likely"))

    def weighed(found: Column) -> Column:
        following = F.slice(found, F.lit(2), F.size(found) - 1)
        steps = F.zip_with(found, following, lambda a, b: F.when(a["kind"] == b["kind"], math.log(SAME_KIND)).otherwise(math.log(OTHER_KIND)))
        in_text = F.aggregate(found, F.lit(0.0), lambda s, x: s + x["likely"]) + F.aggregate(F.slice(steps, F.lit(1), F.size(found) - 1), F.lit(0.0), lambda s, x: s + x)
        return F.least(F.lit(1.0), F.exp(in_text + F.length(token) * F.log(F.length(symbols).cast("double"))))

    return let(F.transform(F.split(token, ""), symbol), weighed)


def _order_is_random(token: Column, symbols: Column) -> Column:
    """Whether both the runs test and the serial-correlation test let the string pass as random."""
    n = F.length(token).cast("double")
    values = F.transform(F.split(token, ""), lambda c: F.instr(symbols, c).cast("double"))

    def passes(v: Column) -> Column:
        mean = F.aggregate(v, F.lit(0.0), lambda a, x: a + x) / n
        return let(mean, lambda m: _passes(v, m, n))

    return let(values, passes)


def _passes(values: Column, mean: Column, n: Column) -> Column:
    high = total(F.transform(values, lambda x: (x > mean).cast("int"))).cast("double")
    following = F.slice(values, F.lit(2), F.size(values) - 1)
    pairs = F.zip_with(F.slice(values, F.lit(1), F.size(values) - 1), following, lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    runs = 1 + total(F.transform(pairs, lambda p: ((p["a"] > mean) != (p["b"] > mean)).cast("int")))
    expected = 1 + 2 * high * (n - high) / n
    spread = F.sqrt((expected - 1) * (expected - 2) / (n - 1))
    variance = F.aggregate(values, F.lit(0.0), lambda s, x: s + (x - mean) * (x - mean))
    serial = F.aggregate(pairs, F.lit(0.0), lambda s, p: s + (p["a"] - mean) * (p["b"] - mean)) / F.nullif(variance, F.lit(0.0))
    return F.coalesce((F.abs(runs - expected) <= NOT_RANDOM * spread) & (F.abs(serial) * F.sqrt(n) <= NOT_RANDOM), F.lit(False))


def _keep_or(written: Callable[[Column], Column], least: int = 0) -> Callable[[Column], Column]:
    """What to write for a match: itself, if its token is shorter than `least`."""
    return lambda match: F.when(F.length(match["token"]) >= least, written(match["text"])).otherwise(match["text"])


def _without_known(text: Column, written: Callable[[Column], Column]) -> Column:
    """The text with secrets of known form replaced, one form after the other."""
    for pattern, group, least in ((ASSIGNMENT, 2, LEAST_ASSIGNED), (ACCESS_KEY, 0, 0), (HEX_KEY, 0, 0)):
        text = replace_matches(text, pattern, _keep_or(written, least), group)
    return text


def code_runs(text: Column) -> Column:
    """All code-like runs (start, end, token), and whether each passes the battery as `random`."""

    def test(m: Column) -> Column:
        def battery(symbols: Column) -> Column:
            return F.struct(
                _chance_in_text(m["token"], symbols).alias("p"),
                (_is_even(m["token"], symbols) & _order_is_random(m["token"], symbols)).alias("random"),
                m["start"].alias("start"),
                m["end"].alias("end"),
                m["token"].alias("token"),
            )

        return let(_symbols(m["token"]), battery)

    tested = F.transform(matches(text, CODE_RUN), test)

    def limit(chances: Column) -> Column:
        """The largest chance that the Benjamini-Hochberg procedure accepts."""
        return F.coalesce(F.array_max(F.transform(chances, lambda p, i: F.when(p <= FALSE_DISCOVERIES * (i + 1) / F.size(chances), p))), F.lit(-1.0))

    def judge(tested: Column) -> Column:
        most = let(F.array_sort(F.transform(tested, lambda t: t["p"])), limit)
        return let(most, lambda most: F.transform(tested, lambda t: t.withField("random", (t["p"] <= most) & t["random"])))

    return let(tested, judge)


def _span(kind: str, found: Column) -> Column:
    return F.transform(found, lambda m: F.struct(m["start"].alias("start"), F.lit(KINDS.index(kind)).alias("kind"), m["end"].alias("end")))


def _joined(spans: Column) -> Column:
    names = F.array(*map(F.lit, KINDS))
    return F.array_join(F.transform(F.array_sort(spans), lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"], s["end"])), ",")


def _count(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")


def secrets_in(text: Column) -> Column:
    """`known` and `random`: arrays of (start, kind, end) for the secrets in a text; none in a null text."""
    content = F.coalesce(text, F.lit(""))
    known = F.concat(
        _span("assign", F.filter(matches(content, ASSIGNMENT, 2), lambda m: F.length(m["token"]) >= LEAST_ASSIGNED)),
        _span("access", matches(content, ACCESS_KEY)),
        _span("hex", matches(content, HEX_KEY)),
    )
    others = _without_known(content, lambda secret: F.repeat(F.lit(" "), F.length(secret)))  # so that no other span moves
    return F.struct(known.alias("known"), _span("random", F.filter(let(others, code_runs), lambda m: m["random"])).alias("random"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """All secrets of every text, in code points with exclusive ends.

    The counts and `base_sha256` cover the known forms; `spans` lists these and
    the strings that look random.  Rows are independent: repeated rows and null
    ids give rows of their own.  Other columns are ignored.
    """
    found = docs.select("doc_id", secrets_in(F.col("text")).alias("secrets"))
    known, random = F.col("secrets.known"), F.col("secrets.random")
    return found.select("doc_id", *(_count(known, kind) for kind in range(3)), F.sha2(_joined(known), 256).alias("base_sha256"), _joined(F.concat(known, random)).alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "<secret>") -> DataFrame:
    """Replace every secret in `text` by a mark.

    Of an assignment, its name goes too.  Texts without secrets, null ones too,
    stay as they are, and so do all rows and other columns.
    """

    def random_replaced(text: Column) -> Column:
        new = F.transform(code_runs(text), lambda m: F.when(m["random"], mark).otherwise(m["token"]))
        pieces = F.zip_with(F.split(text, CODE_RUN, -1), new, lambda gap, new: F.concat(gap, F.coalesce(new, F.lit(""))))
        return F.when(text.rlike(CODE_RUN), F.array_join(pieces, "")).otherwise(text)

    # The document travels as one column, so that none of its names can clash.
    found = docs.select(F.struct("*").alias("document"), _without_known(F.col("text"), lambda _: F.lit(mark)).alias("text"))
    clean = let(F.col("text"), random_replaced).alias("text")
    return found.select(*(clean if name == "text" else F.col("document")[name].alias(name) for name in docs.columns))
