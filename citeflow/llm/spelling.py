"""Spelling variants: words that one inserted, deleted or replaced letter tells apart.

A word that a much more frequent one resembles is taken for a variant of it.

*Meeting.*  One edit changes a single stretch of a word.  Words are cut into
parts, and posted once for each part under all that lies outside it, so two near words
meet where their edit lies, and differ there only in a few letters.

*Comparing.*  The words that meet are sorted.  For each of them the edit matrix
against this list is filled row by row, in a band of one edit around the
diagonal.  Neighbours in the list share their first letters, and so the rows
for them: a row is computed once for all words with the same beginning.  Where
no value of a row is below two, the whole range of words with that beginning is
skipped.  This is done for many words at once, with numpy.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from citeflow.session import durable

#: Latin letters with their accents, and the two signs between them.
RUN = re.compile("[A-Za-zÀ-ÿ]+")
LEAST_LETTERS = 7
LEAST_COUNT = 2
#: A word this many times more frequent is the form of its variants.
FORM_RATIO = 10

#: A part has at most this many letters, as far as MOST_PARTS allows; there are at least LEAST_PARTS.
PART_LETTERS, LEAST_PARTS, MOST_PARTS = 4, 3, 8
#: Distinct words that a task counts before it passes them on.
COUNTED_WORDS = 200_000
#: Ranges of the sorted list that are compared in one go.
RANGES_AT_ONCE = 500_000


def word_counts(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """(word, n): the words of all texts, with only A-Z lower-cased."""

    def count(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter[str] = Counter()

        def counted() -> pd.DataFrame:
            kept = {word: n for word, n in found.items() if len(word) >= least_letters}
            return pd.DataFrame({"word": list(kept), "n": list(kept.values())}).astype({"word": "object", "n": "int64"})

        for frame in frames:
            for text in frame["text"]:
                found.update(RUN.findall((text or "").encode().lower().decode()))  # of bytes, only A-Z change
                if len(found) > COUNTED_WORDS:
                    yield counted()
                    found.clear()
        yield counted()

    return docs.select("text").mapInPandas(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_count)


def _parts(letters):
    return np.clip(-(-letters // PART_LETTERS), LEAST_PARTS, MOST_PARTS)


def postings(words: DataFrame) -> DataFrame:
    """(around, part, n): each word once per part, with what lies around it.

    Parts are those of the shorter of two near words, so a word is cut as what
    it is and as a word with one letter less.
    """
    parts = f"greatest({LEAST_PARTS}, least({MOST_PARTS}, ceil(m / {PART_LETTERS})))"
    cuts = f"transform(sequence(0, {parts} - 1), i -> struct(int(m * i div {parts}) as before, int(m - m * (i + 1) div {parts}) as after))"
    every = F.expr(f"explode(array_distinct(flatten(transform(array(length(word), length(word) - 1), m -> {cuts}))))")
    cut = words.select("word", "n", every.alias("cut"))
    return cut.select(
        F.expr("concat(left(word, cut.before), '|', right(word, cut.after))").alias("around"),
        F.expr("substring(word, cut.before + 1, length(word) - cut.before - cut.after)").alias("part"),
        "n",
    )


def near_rows(groups: np.ndarray, parts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Rows of one group whose parts differ by one edit, in both directions, and the number of first letters they share.

    Rows are sorted by group and part, and no row is repeated.
    """
    n = len(parts)
    flat = np.append(np.frombuffer("".join(parts).encode("utf-32-le"), dtype=np.uint32), 0)
    sizes = np.fromiter(map(len, parts), np.int64, n)
    offsets = np.cumsum(sizes) - sizes

    def letter(rows: np.ndarray, at: int) -> np.ndarray:
        """Each row's letter number `at`, or 0 outside of its part."""
        return np.where((at >= 0) & (at < sizes[rows]), flat[np.minimum(offsets[rows] + max(at, 0), len(flat) - 1)], 0)

    shared = np.full(n, -1)  # first letters that a row shares with the one above
    rows, depth = np.flatnonzero(groups[1:] == groups[:-1]) + 1, 0
    while len(rows):
        shared[rows] = depth
        own = letter(rows, depth)
        rows, depth = rows[(own == letter(rows - 1, depth)) & (own != 0)], depth + 1

    first = np.flatnonzero(shared < 0)
    last = np.append(first[1:], n)
    members = last - first
    word = np.flatnonzero(np.repeat(members, members) > 1)
    low, high = np.repeat(first, members)[word], np.repeat(last, members)[word]
    one = np.ones(len(word), dtype=np.int8)
    # The matrix row before any letter: 1 edit for one letter more, none for none, and no column before the first.
    waiting = [(0, word, low, high, 2 * one, 0 * one, np.where(sizes[word] > 0, one, 2 * one), np.zeros(len(word), np.int64))]
    children: dict[int, tuple[np.ndarray, np.ndarray]] = {}
    found = []
    while waiting:
        depth, word, low, high, less, same, more, common = waiting.pop()
        if len(word) > RANGES_AT_ONCE and len(word) > 1:
            half = len(word) // 2
            state = (word, low, high, less, same, more, common)
            waiting += [(depth, *(part[:half] for part in state)), (depth, *(part[half:] for part in state))]
            continue
        if depth not in children:
            begins = shared <= depth
            children[depth] = np.append(np.flatnonzero(begins), n), np.cumsum(begins)
        starts, counted = children[depth]
        child = counted[low] - 1
        n_children = counted[high - 1] - child
        of = np.repeat(np.arange(len(word)), n_children)
        child = np.arange(len(of)) - np.repeat(np.cumsum(n_children) - n_children, n_children) + child[of]
        low, high, word = starts[child], np.minimum(starts[child + 1], high[of]), word[of]
        less, same, more, common = less[of], same[of], more[of], common[of]
        next_letter = letter(low, depth)
        ends = next_letter == 0
        left = sizes[word] - depth  # the matrix column of the whole word, from the diagonal
        near = ends & (((left == -1) & (less == 1)) | ((left == 0) & (same == 1)) | ((left == 1) & (more == 1)))
        found.append((word[near], low[near], common[near]))
        new_less = np.minimum(less + (letter(word, depth - 1) != next_letter), same + 1)
        new_same = np.minimum(np.minimum(same + (letter(word, depth) != next_letter), new_less + 1), more + 1)
        new_less, new_same = np.where(left < 0, 2, new_less), np.where(left < 1, 2, new_same)
        new_more = np.where(left < 2, 2, np.minimum(more + (letter(word, depth + 1) != next_letter), new_same + 1))
        alone = (low == word) & (high == word + 1)
        go_on = ~ends & ~alone & ((new_less < 2) | (new_same < 2) | (new_more < 2))
        if go_on.any():
            state = word, low, high, *(np.minimum(v, 2).astype(np.int8) for v in (new_less, new_same, new_more)), common + (new_same == 0)
            waiting.append((depth + 1, *(v[go_on] for v in state)))
    return tuple(np.concatenate(column) for column in zip(*found, strict=True)) if found else (np.zeros(0, np.int64),) * 3


def near_words(meeting: pd.DataFrame) -> pd.DataFrame:
    """For whole groups of postings: each word's near ones counted, and those that could be its form.

    Two near words can meet several times.  They count where the first letter
    that differs lies, by the parts of the shorter one.
    """
    around, parts, n = meeting["around"].to_numpy(), meeting["part"].tolist(), meeting["n"].to_numpy()
    groups = np.cumsum(np.append(0, around[1:] != around[:-1]))
    a, b, common = near_rows(groups, parts)
    before = np.array([key.index("|") for key in around])
    after = np.array([len(key) for key in around]) - before - 1
    sizes = before + after + np.fromiter(map(len, parts), np.int64, len(parts))
    shorter = np.minimum(sizes[a], sizes[b])
    cuts = _parts(shorter)
    part = np.minimum(((before[a] + common + 1) * cuts - 1) // np.maximum(shorter, 1), cuts - 1)
    here = (shorter * part // cuts == before[a]) & (shorter - shorter * (part + 1) // cuts == after[a])
    a, b = a[here], b[here]

    def words(rows: np.ndarray) -> list[str]:
        return [around[i].replace("|", parts[i]) for i in rows]

    def strings(values: list[str | None]) -> pd.Series:
        return pd.Series(values, dtype="object")  # pandas' own string type can't be sent when empty

    counts = np.bincount(a, minlength=len(parts))
    counted = np.flatnonzero(counts)
    formed = n[b] >= FORM_RATIO * n[a]
    return pd.DataFrame(
        {
            "word": strings(words(counted) + words(a[formed])),
            "n_near": np.append(counts[counted], np.zeros(formed.sum(), np.int64)),
            "form": strings([None] * len(counted) + words(b[formed])),
            "form_n": pd.array([None] * len(counted) + n[b[formed]].tolist(), dtype="Int64"),
        }
    )


def compare_groups(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """near_words for rows sorted by group, whose groups can reach over several frames."""
    waiting: list[pd.DataFrame] = []
    for frame in frames:
        if not len(frame):
            continue
        around = frame["around"].to_numpy()
        begins = int(np.flatnonzero(around == around[-1])[0])  # the last group can go on in the next frame
        if begins or (waiting and waiting[-1]["around"].iat[-1] != around[0]):
            yield near_words(pd.concat([*waiting, frame.iloc[:begins]], ignore_index=True))
            waiting = []
        waiting.append(frame.iloc[begins:])
    if waiting:
        yield near_words(pd.concat(waiting, ignore_index=True))


def roots(forms: DataFrame) -> DataFrame:
    """(word, root): where the forms of forms lead, for all words with a form.

    Every round doubles the steps taken.  A form is FORM_RATIO times more
    frequent than its variant, so there are few.
    """
    reached = forms.select("word", F.col("form").alias("root"))
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        stepped = durable(reached.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        reached = stepped.select("word", "root")
        if not stepped.where("moved").take(1):
            return reached


def group_spelling_variants(docs: DataFrame, least_letters: int = LEAST_LETTERS, least_count: int = LEAST_COUNT) -> DataFrame:
    """One row per word: how often it occurs (n), its near words (n_near), its form with its frequency (form_n), and its root.

    A word's form is its most frequent near word, the first in code-point order
    among equals, if that is FORM_RATIO times as frequent as the word; else it
    is null.  The root is found by going from form to form, and is the word
    itself where it has none.  Null and empty texts have no words; only the
    column `text` is read, so repeated rows count again.
    """
    words = durable(word_counts(docs, least_letters, least_count))
    meeting = postings(words).repartition("around").sortWithinPartitions("around", "part")
    near = meeting.mapInPandas(compare_groups, "word string, n_near long, form string, form_n long")
    own = words.select("word", "n", F.lit(0).cast("long").alias("n_near"), F.lit(None).cast("string").alias("form"), F.lit(None).cast("long").alias("form_n"))
    candidate = F.when(F.col("form").isNotNull(), F.struct((-F.col("form_n")).alias("n"), "form"))
    compared = durable(
        own.unionByName(near.withColumn("n", F.lit(None).cast("long")))
        .groupBy("word")
        .agg(F.max("n").alias("n"), F.sum("n_near").alias("n_near"), F.min(candidate).alias("best"))
        .select("word", "n", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n"))
    )
    return compared.join(roots(compared.where("form is not null")), "word", "left").select(
        "word", "n", "n_near", "form", "form_n", F.coalesce("root", "word").alias("root")
    )
