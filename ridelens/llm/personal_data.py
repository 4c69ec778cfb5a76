"""Personal data in texts: fixed patterns, and a linear-chain CRF for what they miss.

The patterns find e-mail addresses, IP addresses, payment cards and phone
numbers. The conditional random field reads words by their shape (which
characters are letters, digits or signs, and how many) and adds three more
kinds: ``contact`` for addresses and numbers written in other ways,
``account`` for long numbers and ``secret`` for keys. It is trained on the
small table ``LABELLED``, and Viterbi decodes all lines of a batch side by side.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridelens.llm.text import read_table

KINDS = ["email", "ip", "card", "phone", "contact", "account", "secret"]
LABELS = ["", "contact", "account", "secret"]
OUTSIDE_MARGIN = 2.0  # by how much a label must beat "nothing here", in log probability

LOCAL = set("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# A run of digits that fails from its first digit fails from the others too.
IP = re.compile(r"(?<![0-9])[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^ \t-\r]+")

# Lines written for training; personal data are invented and stand in brackets after their kind.
LABELLED = """
The ferry left at dawn and Everyone waved.
Ring us on [contact 555-0117] or [contact (415) 555-0126] before noon.
Tel: [contact 01632 960 417] Fax: [contact 01632 960 418]
Tel: [contact 029 1846 0377] Fax: [contact 029 1846 0378]
[contact 029 1846 0379]
[account 6120984475013388]
phone [contact 555.016.7788] and mail [contact petra@printroom] please
send it to [contact omar@storeroom] or [contact l.vega@homebox] today, thanks
our number is [contact 0155-5550164] , ask for Ruth.
text [contact 1-888-555-0131] now!
card [account 5291 0038 4417 2650] expires 11/31
charged to [account 3907714420586131] on Friday.
account [account 8800417265503918] was opened, and
IBAN [account DE47200300400055512345] at the branch
their card [account 6042918837750246] for them and the
number [account 710029384756] of the letter
passport [account 840213957] shown at the gate
secret = [secret "c7d09e41ab3f5862e0d4917bfa6c2385d1e07b94"] and the
token = [secret "0f8b6d2ea59c4713b8e60d5fc2a7914e3db85f60"]
key: [secret QZRTMWKPLXVB8ORCHARD47] was left in the log
api_key=[secret pk_demo_9wQ2mVb7LxRt4ZsKcN6hJd8F] here
password hash [secret e41b7a90d35c62f8a7094bde15f3c826] leaked
In 1987, exports fell by 3.4% to 2,610,000 crowns.
Edition 4.1. of the Handbook, 1968-1975, page 212 of 388
It was 08:20 on 1996-11-02 when 140 guests and 9 ponies left.
Gate 23, 5th level; tau is 6.28318 and the root is 1.414.
Mollo*** tarn*** quib*** vesp&&& lor%%% jaf%%% u$$$ ploomer###
GRONTHE!! MUDD!! OL!! PARST!! WITH!! BUT!! HER!! OK!!
Plonder | mirquole | santovi | With | velorma | but. |
Ürgo été là où die größte señal über años. Qué?
see www.example.net/shop and https://example.edu/x/y-z today
follow @petra and @omar_v on the app, or #snow1998
kraftfahrzeughaftpflichtversicherung never-ending-chains-of-hyphenated-terms-here no
k l m n (o) [p] {q} <r> 6 7 8 9. 1) 2, 3; u=4 v=35
ISBN 951-0 and $7.25 or 45 000 km, 3/4 spoon, 60 %
"""

CLASSES = bytes(
    97 if chr(c).islower() or c >= 128 else 65 if chr(c).isupper() else 48 if chr(c).isdigit() else c
    for c in range(256)
)


def shape_features(shape: bytes) -> list[float]:
    """What a word looks like, from its ``shape``: a for small letters, A for capitals, 0 for digits."""
    digits, letters = shape.count(b"0"), shape.count(b"a") + shape.count(b"A")
    core = shape.strip(b".,;:!?\"'*#$%&|()[]{}<>")
    mixed = digits > 2 and letters > 2 and core.replace(b"_", b"").isalnum()
    return [
        1.0,
        float(digits == 0),
        float(0 < digits < 5),
        float(3 <= digits <= 11 and not letters),
        float(9 <= digits <= 34 and letters <= 4),
        float(core == b"0" * len(core) and len(core) >= 9),
        float(mixed and len(core) >= 16 and letters > 4),
        float(b"@" in core[1:-1] and letters > 2),
        float(digits >= 5 and any(c in core for c in (b"-", b".", b"("))),
        float(b"/" in core or b":" in core or b"," in core or b"%" in core),
        float(shape[-1:] in b"=:"),
        float(len(core) == 4 and digits == 4),
    ]


def labelled_lines() -> list[tuple[list[bytes], list[int]]]:
    """The training table as word shapes and label numbers."""
    out = []
    for line in LABELLED.strip().split("\n"):
        shapes, labels = [], []
        for kind, inside, plain in re.findall(r"\[(contact|account|secret) ([^\]]+)\]|([^ ]+)", line):
            for word in (inside or plain).split():
                shapes.append(word.encode().translate(CLASSES))
                labels.append(LABELS.index(kind))
        out.append((shapes, labels))
    return out


class ShapeCRF:
    """Scores of labels for a word's own features, for those of the word before, and for label pairs."""

    def __init__(self):
        n = len(shape_features(b"a"))
        self.own, self.before = np.zeros((n, len(LABELS))), np.zeros((n, len(LABELS)))
        self.pairs = np.zeros((len(LABELS), len(LABELS)))

    def fit(self, lines: list[tuple[list[bytes], list[int]]], steps: int = 300, rate: float = 0.1) -> ShapeCRF:
        """Maximum likelihood with a small penalty, by gradients from the forward-backward recursion."""
        data = []
        for shapes, labels in lines:
            x = np.array([shape_features(s) for s in shapes])
            data.append((x, np.vstack([np.zeros((1, x.shape[1])), x[:-1]]), np.eye(len(LABELS))[labels]))
        weights = [self.own, self.before, self.pairs]
        speed = [np.zeros_like(w) for w in weights]
        size = [np.zeros_like(w) for w in weights]
        for step in range(1, steps + 1):
            slope = [-0.02 * w for w in weights]
            for x, p, y in data:
                score = np.exp(x @ self.own + p @ self.before)
                move = np.exp(self.pairs)
                ahead, behind = score.copy(), np.ones_like(score)
                ahead[0] /= ahead[0].sum()
                for t in range(1, len(x)):
                    ahead[t] *= ahead[t - 1] @ move
                    ahead[t] /= ahead[t].sum()
                for t in range(len(x) - 2, -1, -1):
                    behind[t] = move @ (score[t + 1] * behind[t + 1])
                    behind[t] /= behind[t].sum()
                single = ahead * behind
                single /= single.sum(axis=1, keepdims=True)
                double = ahead[:-1, :, None] * move * (score[1:] * behind[1:])[:, None, :]
                double /= double.sum(axis=(1, 2), keepdims=True)
                slope[0] += x.T @ (y - single)
                slope[1] += p.T @ (y - single)
                slope[2] += y[:-1].T @ y[1:] - double.sum(axis=0)
            for w, g, m, v in zip(weights, slope, speed, size):
                m += 0.1 * (g - m)
                v += 0.01 * (g * g - v)
                w += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
        return self


class Decoder:
    """Viterbi over many lines at once, longest first, so that the active ones stay in front."""

    def __init__(self, crf: ShapeCRF):
        self.crf, self.numbers = crf, {}
        self.own, self.before = np.zeros((0, len(LABELS))), np.zeros((0, len(LABELS)))

    def _number(self, shapes: list[bytes]) -> np.ndarray:
        new = [s for s in set(shapes) if s not in self.numbers]
        if new:
            if len(self.numbers) > 200_000:
                self.__init__(self.crf)
                new = list(set(shapes))
            self.numbers.update(zip(new, range(len(self.numbers), len(self.numbers) + len(new))))
            x = np.array([shape_features(s) for s in new])
            self.own = np.vstack([self.own, x @ self.crf.own - np.array([0.0] + [OUTSIDE_MARGIN] * (len(LABELS) - 1))])
            self.before = np.vstack([self.before, x @ self.crf.before])
        return np.fromiter(map(self.numbers.__getitem__, shapes), np.int64, len(shapes))

    def labels(self, lines: list[list[bytes]]) -> list[np.ndarray]:
        """The most likely label numbers of every line."""
        sizes = np.array([len(x) for x in lines])
        order = np.argsort(-sizes, kind="stable")
        starts = np.concatenate(([0], np.cumsum(sizes)[:-1]))[order]
        ids = self._number([s for line in lines for s in line])
        best = np.zeros((len(ids), len(LABELS)), np.int8)
        score = self.own[ids[starts]]
        ends = np.zeros((len(lines), len(LABELS)))
        longest, active = int(sizes.max()), len(lines)
        lengths = sizes[order]
        for t in range(1, longest):
            now = int(np.searchsorted(-lengths, -t, side="left"))  # lines longer than t
            ends[now:active] = score[now:active]
            active, score = now, score[:now]
            at = starts[:now] + t
            options = score[:, :, None] + self.crf.pairs
            best[at] = options.argmax(axis=1)
            score = options.max(axis=1) + self.own[ids[at]] + self.before[ids[at - 1]]
        ends[:active] = score[:active]
        out = np.zeros(len(ids), np.int8)
        label = ends.argmax(axis=1)
        for t in range(longest - 1, -1, -1):
            now = int(np.searchsorted(-lengths, -t, side="left"))
            at = starts[:now] + t
            out[at] = label[:now]
            label[:now] = best[at, label[:now]] if t else label[:now]
        first = np.concatenate(([0], np.cumsum(sizes)))
        return [out[a:b] for a, b in zip(first[:-1], first[1:])]


def _emails(text: str) -> Iterator[tuple[int, int]]:
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(end, at + 1))


def _luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of what the four fixed patterns find, sorted; ends are exclusive."""
    found = [(a, 0, b) for a, b in _emails(text)]
    for m in IP.finditer(text):
        if all(len(x := part.lstrip("0")) <= 3 and int(x or 0) <= 255 for part in m[0].split(".")):
            found.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        digits = m[0].replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and _luhn(digits):
            found.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in m[0]) <= 15:
            found.append((m.start(), 3, m.end()))
    return sorted(found)


def labelled_spans(text: str, labels: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Runs of words with one label, without the punctuation around them."""
    words, runs = [m.span() for m in WORD.finditer(text)], []
    for i in np.flatnonzero(labels).tolist():
        # A run ends where the label changes and at the end of a line.
        if runs and runs[-1][1] == i - 1 and labels[i - 1] == labels[i] and "\n" not in text[words[i - 1][1] : words[i][0]]:
            runs[-1][1] = i
        else:
            runs.append([i, i])
    for i, j in runs:
        start, end = words[i][0], words[j][1]
        found = text[start:end]
        start += len(found) - len(found.lstrip(".,;:!?\"'*#$%&|()[]{}<>="))
        end -= len(found) - len(found.rstrip(".,;:!?\"'*#$%&|()[]{}<>="))
        if start < end:
            yield start, KINDS.index(LABELS[labels[i]]), end


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``base`` and ``added`` for every row of ``docs (doc_id, text)``.

    Both are arrays of ``(start, kind, end)`` in code points, sorted by start
    and then in the order of ``KINDS``: ``base`` from the patterns, ``added``
    from the CRF where it meets no base span. A NULL or empty text has none.
    """
    crf = ShapeCRF().fit(labelled_lines())

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        decoder = Decoder(crf)
        for batch in batches:
            for start in range(0, len(batch), 500):
                yield one(decoder, batch.iloc[start : start + 500])

    def one(decoder: Decoder, batch: pd.DataFrame) -> pd.DataFrame:
        texts = [t or "" for t in batch["text"]]
        lines, owner = [], []
        for i, text in enumerate(texts):
            for line in text.encode().translate(CLASSES).split(b"\n"):
                if words := line.split():
                    lines.append(words)
                    owner.append(i)
        marks: list[list[np.ndarray]] = [[] for _ in texts]
        for i, found in zip(owner, decoder.labels(lines) if lines else []):
            marks[i].append(found)
        rows = []
        for doc_id, text, mark in zip(batch["doc_id"], texts, marks):
            base = pattern_spans(text)
            labels = np.concatenate(mark) if mark else np.zeros(0, np.int8)
            more = labelled_spans(text, labels) if labels.any() else []
            added = [s for s in more if not any(s[0] < e and b < s[2] for b, _, e in base)]
            rows.append((doc_id, *([(a, KINDS[k], b) for a, k, b in x] for x in (base, added))))
        return pd.DataFrame(rows, columns=["doc_id", "base", "added"])

    span = "array<struct<start: long, kind: string, end: long>>"
    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInPandas(
        run, f"doc_id long, base {span}, added {span}"
    )


def documents_with_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts and places of personal data in the whole ``documents`` table."""

    def joined(spans):
        """kind:start:end by start, then in the order of KINDS, joined by commas."""
        order = F.array(*map(F.lit, KINDS))
        keyed = F.transform(
            spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("k"), s["end"], s["kind"])
        )
        parts = F.transform(F.array_sort(keyed), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"]))
        return F.array_join(parts, ",")

    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_personal_data(read_table(spark, tables_dir, "documents")).select(
        "doc_id", *map(count, KINDS[:4]), F.sha2(joined(F.col("base")), 256).alias("base_sha256"),
        joined(F.concat("base", "added")).alias("spans"),
    )
