"""Personal data in texts: exact rules plus a semi-Markov conditional random field.

Exact rules confirm the plain forms (e-mail addresses, IPv4 addresses, card
numbers, international phone numbers).  What they leave - numbers written in
pieces, addresses spelled with "(at)" - is decided by a semi-Markov conditional
random field: it scores whole candidate spans by features that only a whole
span has (digit count, grouping, checksum, the words before it), and one
dynamic program per stretch of text picks the boundaries and kinds that score
best together.  Confirmed spans are fixed parts of that segmentation; the
program decodes what lies between them.  Entities span at most MAX_ATOMS
pieces, so work grows with the length of the text.

The field is trained here, on sentences that `training_examples` makes up.
"""

from __future__ import annotations

import hashlib
import random
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from citeflow.llm.documents import map_texts

KINDS = ("email", "ip", "card", "phone")
#: Longest entity, in digit groups and separators.
MAX_ATOMS = 14

DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
LOCAL_CHARS = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
#: All numeric kinds lie within one such stretch.
NUMERIC = re.compile(r"[0-9+][0-9 ().+-]*")
DOTTED = re.compile(r"[0-9]+(?:\.[0-9]+)*")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
SPELLED = re.compile(r"[A-Za-z0-9._%+-]{1,64} ?(?:\(at\)|\[at\]) ?[A-Za-z0-9-]{1,63}(?: ?(?:\(dot\)|\[dot\]|\.) ?[A-Za-z0-9-]{1,63}){1,8}")
ATOM = re.compile(r"[0-9]+|[^0-9]")
LAST_WORD = re.compile(r"([A-Za-z]+)[^A-Za-z0-9]*$")

#: Words that announce a kind.
CUES = {
    "phone": {"phone", "tel", "telephone", "call", "mobile", "cell", "fax", "ring", "text"},
    "card": {"card", "visa", "mastercard", "credit", "debit", "paid"},
    "ip": {"ip", "host", "server", "address", "from", "ping"},
    "none": {"order", "invoice", "isbn", "item", "version", "on", "since", "id", "no", "number", "total"},
}

Span = tuple[int, int, int]  # kind, start, end in code points

SPANS_COLUMNS = "n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string"


def luhn(digits: str) -> bool:
    """The checksum that card numbers satisfy."""
    odd, even = digits[-1::-2], digits[-2::-2]
    return (sum(map(int, odd)) + sum(sum(divmod(2 * int(d), 10)) for d in even)) % 10 == 0


def digits_of(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def rule_spans(text: str) -> list[Span]:
    """The spans that the exact rules confirm, leftmost and non-overlapping within a kind."""
    found: list[Span] = []
    taken = 0
    for match in DOMAIN.finditer(text) if "@" in text else ():
        start = match.start()
        while start > taken and text[start - 1] in LOCAL_CHARS:
            start -= 1
        if start < match.start():
            found.append((0, start, match.end()))
            taken = match.end()
    for stretch in NUMERIC.finditer(text):
        at, part = stretch.start(), stretch.group()
        if len(part) < 7:
            continue
        if "." in part:
            for match in DOTTED.finditer(part):
                octets = match.group().split(".")
                place = at + match.start()
                for i in range(0, len(octets) - 3, 4):
                    four = octets[i : i + 4]
                    length = sum(map(len, four)) + 3
                    if all(len(o.lstrip("0")) <= 3 and int(o[-3:]) <= 255 for o in four):
                        found.append((1, place, place + length))
                    place += length + 1
        if len(part) >= 16:
            for match in CARD.finditer(part):
                digits = digits_of(match.group())
                if 16 <= len(digits) <= 19 and luhn(digits):
                    found.append((2, at + match.start(), at + match.end()))
        if "+" in part:
            for match in PHONE.finditer(part):
                if 8 <= len(digits_of(match.group())) <= 15:
                    found.append((3, at + match.start(), at + match.end()))
    return sorted(found)


# The semi-Markov field

N_FEATURES = 26


def span_features(text: str, before: str, after: str) -> list[int]:
    """Indices of the features that hold for a whole candidate span."""
    digits = digits_of(text)
    n = len(digits)
    groups = [len(g) for g in re.findall(r"[0-9]+", text)]
    word = LAST_WORD.search(before)
    cue = word.group(1).lower() if word else ""
    spelled = "at)" in text or "at]" in text
    dotted = text.count(".") == len(groups) - 1 and len(groups) == 4
    holds = (
        True,
        n < 7,
        7 <= n <= 9,
        10 <= n <= 11,
        12 <= n <= 15,
        16 <= n <= 19,
        n > 19,
        bool(groups) and groups[-1] == 4 and len(groups) in (3, 4) and n in (10, 11),
        "(" in text and ")" in text,
        text.count("(") != text.count(")"),
        16 <= n <= 19 and luhn(digits),
        len(groups) == 4 and set(groups) == {4},
        dotted and all(g <= 3 for g in groups) and all(int(x) <= 255 for x in re.findall(r"[0-9]+", text)),
        len(groups) == 1,
        len(groups) > 5,
        "  " in text or "--" in text,
        cue in CUES["phone"],
        cue in CUES["card"],
        cue in CUES["ip"],
        cue in CUES["none"],
        before[-1:].isalnum() or after[:1].isalnum(),
        before[-1:] in tuple("#$€£./-") and before != "",
        after[:1] in tuple("%/-") and after != "",
        len(groups) == 3 and groups in ([4, 2, 2], [2, 2, 4]),
        spelled,
        spelled and ("dot" in text or "." in text),
    )
    return [i for i, held in enumerate(holds) if held]


class Lattice:
    """Candidate spans of one stretch: which atoms each covers, and its features."""

    def __init__(self, text: str, start: int, end: int):
        matches = [(m.start() + start, m.end() + start) for m in ATOM.finditer(text[start:end])]
        spelled = SPELLED.fullmatch(text[start:end])
        if spelled:
            matches = [(start, end)]
        self.atoms = matches
        self.spans: list[tuple[int, int]] = []
        rows = []
        for i, (a, _) in enumerate(matches):
            if not (spelled or text[a] in "0123456789(+"):
                continue
            for j in range(i, min(len(matches), i + MAX_ATOMS)):
                b = matches[j][1]
                if not (spelled or text[b - 1] in "0123456789") or (b - a < 7):
                    continue
                row = np.zeros(N_FEATURES)
                row[span_features(text[a:b], text[max(0, a - 24) : a], text[b : b + 1])] = 1
                self.spans.append((i, j + 1))
                rows.append(row)
        self.features = np.array(rows).reshape(len(rows), N_FEATURES)

    def decode(self, weights: np.ndarray) -> list[Span]:
        """The best-scoring segmentation's entities."""
        n = len(self.atoms)
        scores = self.features @ weights
        best, back = np.zeros(n + 1), [None] * (n + 1)
        ending: dict[int, list[int]] = {}
        for k, (_, j) in enumerate(self.spans):
            ending.setdefault(j, []).append(k)
        for j in range(1, n + 1):
            best[j], back[j] = best[j - 1], None
            for k in ending.get(j, ()):
                kind = int(np.argmax(scores[k]))
                total = best[self.spans[k][0]] + scores[k, kind]
                if total > best[j]:
                    best[j], back[j] = total, (k, kind)
        found, j = [], n
        while j > 0:
            if back[j] is None:
                j -= 1
            else:
                (k, kind), (i, end) = back[j], self.spans[back[j][0]]
                found.append((kind, self.atoms[i][0], self.atoms[end - 1][1]))
                j = i
        return found[::-1]

    def gradient(self, weights: np.ndarray, truth: set[Span]) -> np.ndarray:
        """Features of the true segmentation less those expected under the model."""
        n = len(self.atoms)
        scores = np.exp(np.clip(self.features @ weights, -30, 30))
        ahead, behind = np.zeros(n + 1), np.zeros(n + 1)
        ahead[0] = behind[n] = 1
        totals = scores.sum(axis=1)
        for j in range(1, n + 1):
            ahead[j] = ahead[j - 1] + sum(ahead[i] * totals[k] for k, (i, e) in enumerate(self.spans) if e == j)
        for i in range(n - 1, -1, -1):
            behind[i] = behind[i + 1] + sum(behind[e] * totals[k] for k, (s, e) in enumerate(self.spans) if s == i)
        expected = np.array([ahead[i] * behind[e] for i, e in self.spans])[:, None] * scores / ahead[n]
        actual = np.array([[(kind, self.atoms[i][0], self.atoms[e - 1][1]) in truth for kind in range(len(KINDS))] for i, e in self.spans])
        return self.features.T @ (actual - expected)


def training_examples(n: int, seed: int = 7) -> list[tuple[str, set[Span]]]:
    """Made-up sentences, each with one number or spelled-out address and its true spans."""
    draw = random.Random(seed)

    def number(k: int) -> str:
        return str(draw.randint(1, 9)) + "".join(str(draw.randint(0, 9)) for _ in range(k - 1))

    def card() -> str:
        body = number(15)
        body += next(str(d) for d in range(10) if luhn(body + str(d)))
        return draw.choice([".", "  "]).join(body[i : i + 4] for i in range(0, 16, 4))

    makers = {
        3: lambda: draw.choice(["({}) {}-{}", "{}-{}-{}", "{} {} {}", "{}.{}.{}"]).format(number(3), number(3), number(4)),
        2: card,
        1: lambda: draw.choice([" . ", ". "]).join(str(draw.randint(0, 255)) for _ in range(4)),
        0: lambda: f"user{number(2)} {draw.choice(['(at)', '[at]'])} mail{draw.choice(['.', ' (dot) ', ' [dot] '])}example{draw.choice(['.', ' (dot) '])}com",
        None: lambda: draw.choice([number(draw.randint(7, 22)), f"{number(4)}-{draw.randint(10, 12)}-{draw.randint(10, 28)}", f"{number(5)}-{number(4)}", f"{number(3)}.{number(3)}.{number(3)}.{number(3)}.{number(2)}", f"{number(4)} {number(4)} {number(4)} {number(4)}"]),
    }
    cues = {3: "phone", 2: "card", 1: "ip", 0: "phone", None: "none"}
    examples = []
    for _ in range(n):
        kind = draw.choice([3, 3, 2, 1, 0, None, None, None])
        word = draw.choice([*sorted(CUES[cues[kind]]), "so", "then", "and", "with"])
        body = makers[kind]()
        text = f"{word} {body} {draw.choice(['and', 'or', 'now'])}"
        at = len(word) + 1
        examples.append((text, set() if kind is None else {(kind, at, at + len(body))}))
    return examples


def open_stretches(text: str, confirmed: list[Span]) -> list[tuple[int, int]]:
    """Stretches that may hold an entity and that no confirmed span touches."""
    stretches = []
    taken = sorted((start, end) for _, start, end in confirmed)
    spelled = [m.span() for m in SPELLED.finditer(text)] if "at)" in text or "at]" in text else []
    numeric = [m.span() for m in NUMERIC.finditer(text) if m.end() - m.start() >= 7]
    k = 0
    for start, end in sorted(spelled + numeric):
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if stretches and start < stretches[-1][1]:
            continue
        if text[start - 1 : start] == "(" and (k == 0 or taken[k - 1][1] < start):
            start -= 1
        i = k
        while start < end:
            stop = min(end, taken[i][0]) if i < len(taken) else end
            if stop - start >= 7:
                stretches.append((start, stop))
            if i >= len(taken) or taken[i][0] >= end:
                break
            start, i = max(start, taken[i][1]), i + 1
    return stretches


@lru_cache(maxsize=4)
def train_field(n_examples: int = 240, rounds: int = 60, rate: float = 0.5, penalty: float = 0.02) -> np.ndarray:
    """Weights per feature and kind, by gradient ascent on the likelihood of the true segmentations."""
    prepared = []
    for text, truth in training_examples(n_examples):
        for start, end in open_stretches(text, []):
            prepared.append((Lattice(text, start, end), truth))
    weights = np.zeros((N_FEATURES, len(KINDS)))
    weights[0] = -2.0
    for _ in range(rounds):
        step = sum((lattice.gradient(weights, truth) for lattice, truth in prepared if lattice.spans), np.zeros_like(weights))
        weights += rate * (step * 8 / len(prepared) - penalty * weights)
    return weights


def field_spans(text: str, confirmed: list[Span], weights: np.ndarray) -> list[Span]:
    """Entities that the field finds around the confirmed spans."""
    return [span for start, end in open_stretches(text, confirmed) for span in Lattice(text, start, end).decode(weights)]


def joined(spans: list[Span]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in spans)


def find_personal_data(docs: DataFrame) -> DataFrame:
    """All personal data spans of every text, in code points with exclusive ends.

    The counts and `base_sha256` cover the spans that exact rules confirm;
    `spans` lists these and the field's.  A null text counts as empty and has
    none.  Rows are independent: repeated rows and null ids give rows of their
    own.  Other columns are ignored.
    """
    weights = train_field()

    def find(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"], strict=True):
                text = text or ""
                base = rule_spans(text)
                counts = [sum(kind == k for kind, _, _ in base) for k in range(len(KINDS))]
                every = sorted(base + field_spans(text, base, weights))
                rows.append((doc_id, *counts, hashlib.sha256(joined(base).encode()).hexdigest(), joined(every)))
            yield pd.DataFrame(rows, columns=["doc_id", "n_email", "n_ip", "n_card", "n_phone", "base_sha256", "spans"])

    return map_texts(docs, find, SPANS_COLUMNS)
