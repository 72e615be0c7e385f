"""Find personal data: e-mail addresses, IP addresses, payment cards and phone numbers.

Fixed patterns find well-formed items. A linear-chain conditional random field then adds
looser ones, such as phone numbers without a country code, from the shapes of neighbouring
words. Words without a digit or an at sign are always outside, so only runs of the other
words are decoded, all runs of a batch together.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from adledger.llm.common import chunks, id_and_text

KINDS = ("email", "ip", "card", "phone")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
#: A word that holds a digit or an at sign.
_MARKED = re.compile(r"(?<!\S)[^\s0-9@]*+[0-9@]\S*+")

#: Made-up lines from which the field learns. Each marked word is followed by / and the first letter of
#: its kind: e-mail, ip, card, phone; other words are outside.
LABELLED = """
call (434)/p 555-2368/p today
phone 555-0147/p or 555-0199/p
my number is 202/p 555/p 0143/p thanks
tel 020/p 7946/p 0958/p now
ring 0171-555-0134/p after 5
fax (020)/p 7946-0321/p room 12
mobile 555.014.7788/p ok
reach me at 1-800-555-0175/p please
write to ann.lee@mail/e soon
mail bob_77@home/e or wait
contact joe@/e later
send it to kim@office-net/e today
card 4111-1111-1111-1111/c exp 12/27
pay with 4000/c 1234/c 5678/c 9010/c soon
visa 5500/c 0000/c 0000/c 0004/c
host 10.0.0.1:8080/i is up
from 192.168.0.12:443/i to port 22
server 172.16.5.9/24/i down
in 1999 there were 42 of 300
version 2.0.1 and 3.11.4 came out
it cost 1,299.00 or 15% less
on 2024-05-17 at 10:30 we met
pages 12-18 and 20-25
id a1b2c3d4e5f6 is a hash
key X9f3K2m8Q1 and token=7f9a1c2b3d4e
hash 9e107d9d372bb6826bd81d3542a419d6 here
line 9. and 10. end
room 101 2nd floor 3 beds
order 20240517 has 16 items 7
sum 1000 2000 3000 4000 5000
isbn 978-3-16-148410-0 shelf 7
secret=c4f81b2207d93e5a6 was set
api_key="5d1402abc4b2a76b9719" in use
password=83a1f77b2c9 token="aa04410b7d12345" end
pwd=90715b3316d2 key=1177e20455c8 x
follow @home and @news now
scores 3-1 4-2 0-0
1 2 3 4 5 6 7 8 9
year 2023 2024 2025 2026
ratio 0.12 0.55 0.98
"""
_STATES = len(KINDS) + 1
_FEATURES = 1 << 12


def passes_luhn(digits: str) -> bool:
    """The check-digit rule of payment cards."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(d - 9 * (d > 9) for d in doubled)) % 10 == 0


def fixed_spans(text: str) -> list[tuple[str, int, int]]:
    """Well-formed items as (kind, start, end), each kind leftmost and without overlap."""
    spans = []
    at, done = text.find("@"), 0
    while at >= 0:
        begin = at
        while begin > done and (near := _LOCAL.search(text, max(done, begin - 64), begin)):
            begin = near.start()
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            spans.append(("email", begin, done := domain.end()))
        at = text.find("@", max(at + 1, done))
    for found in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in found[0].split(".")):
            spans.append(("ip", *found.span()))
    for found in _CARD.finditer(text):
        digits = found[0].replace(" ", "").replace("-", "")
        if 16 <= len(digits) <= 19 and passes_luhn(digits):
            spans.append(("card", *found.span()))
    for found in _PHONE.finditer(text):
        if 8 <= sum(map(str.isdigit, found[0])) <= 15:
            spans.append(("phone", *found.span()))
    return spans


@lru_cache(maxsize=50_000)
def _features(word: str) -> tuple[int, ...]:
    """Hashed shape features of one word: its outline, character classes and number of digits."""
    core = word.strip(",;!?\"'")
    outline = re.sub(r"[^\W\d_]+", "x", core)
    digits = sum(map(str.isdigit, core))
    classes = "".join(sorted(set(re.sub(r"\d", "9", outline))))
    shape = re.sub(r"\d+", lambda run: f"d{min(len(run[0]), 9)}", outline)[:40]
    named = (f"shape={shape}", f"classes={classes}", f"digits={min(digits, 20)}", f"both={classes}{min(digits, 20)}")
    return tuple(int.from_bytes(hashlib.blake2b(n.encode(), digest_size=4).digest()) % _FEATURES for n in named)


def _padded(runs: list[list[str]]) -> tuple[np.ndarray, np.ndarray]:
    """Features of equally long rows of words, and which places are filled."""
    longest = max(map(len, runs))
    features = np.zeros((len(runs), longest, 4), np.int64)
    filled = np.zeros((len(runs), longest), bool)
    for row, run in enumerate(runs):
        features[row, : len(run)] = [_features(word) for word in run]
        filled[row, : len(run)] = True
    return features, filled


class ShapeField:
    """A linear-chain conditional random field: state weights per feature, and transitions."""

    def __init__(self) -> None:
        self.emit = np.zeros((_FEATURES, _STATES))
        self.move = np.zeros((_STATES, _STATES))

    def fit(self, runs: list[list[str]], states: list[list[int]], steps: int = 800, rate: float = 0.5) -> ShapeField:
        """Gradient ascent on the penalised conditional likelihood, by forward and backward sums."""
        features, filled = _padded(runs)
        rows, length = filled.shape
        truth = np.zeros((rows, length), np.int64)
        for row, run in enumerate(states):
            truth[row, : len(run)] = run
        for _ in range(steps):
            score = self.emit[features].sum(2)
            forward, backward = score.copy(), np.zeros_like(score)
            for t in range(1, length):
                reached = score[:, t] + np.logaddexp.reduce(forward[:, t - 1, :, None] + self.move, axis=1)
                forward[:, t] = np.where(filled[:, t, None], reached, forward[:, t - 1])
            for t in range(length - 2, -1, -1):
                ahead = np.logaddexp.reduce(self.move + (score[:, t + 1] + backward[:, t + 1])[:, None], axis=2)
                backward[:, t] = np.where(filled[:, t + 1, None], ahead, 0)
            total = np.logaddexp.reduce(forward[:, -1], axis=1)
            chance = np.exp(forward + backward - total[:, None, None])
            error = (np.eye(_STATES)[truth] - chance) * filled[:, :, None]
            emit, move = -0.003 * self.emit, -0.003 * self.move
            np.add.at(emit, features, error[:, :, None])
            for t in range(1, length):
                here = filled[:, t]
                pair = forward[here, t - 1, :, None] + self.move + (score[here, t] + backward[here, t])[:, None]
                move -= np.exp(pair - total[here, None, None]).sum(0)
                np.add.at(move, (truth[here, t - 1], truth[here, t]), 1)
            self.emit += rate * emit / 4
            self.move += rate * move / 4
        return self

    def decode(self, runs: list[list[str]]) -> list[list[int]]:
        """The best states of each run by Viterbi, for runs of similar length at a time."""
        out: list[list[int]] = [[] for _ in runs]
        order = sorted(range(len(runs)), key=lambda i: len(runs[i]))
        for first in range(0, len(order), 512):
            mine = order[first : first + 512]
            features, filled = _padded([runs[i] for i in mine])
            score = self.emit[features].sum(2)
            best, back = score[:, 0], []
            for t in range(1, filled.shape[1]):
                options = best[:, :, None] + self.move
                go = filled[:, t, None]
                back.append(np.where(go, options.argmax(1), np.arange(_STATES)))
                best = np.where(go, options.max(1) + score[:, t], best)
            path = [best.argmax(1)]
            for pointers in reversed(back):
                path.append(np.take_along_axis(pointers, path[-1][:, None], 1)[:, 0])
            states = np.stack(path[::-1], 1)
            for row, i in enumerate(mine):
                out[i] = states[row, : len(runs[i])].tolist()
        return out


@lru_cache(maxsize=1)
def trained_field() -> ShapeField:
    """The field fitted to the labelled lines."""
    runs, states = [], []
    for line in LABELLED.strip().splitlines():
        runs.append([])
        states.append([])
        for token in [*line.split(), "."]:
            word, kind = (token[:-2], token[-1]) if re.search(r"/[eicp]$", token) else (token, "")
            if re.search(r"[0-9@]", word):
                runs[-1].append(word)
                states[-1].append("eicp".index(kind) + 1 if kind else 0)
            elif runs[-1]:
                runs.append([])
                states.append([])
    pairs = [(r, s) for r, s in zip(runs, states, strict=True) if r]
    return ShapeField().fit([r for r, _ in pairs], [s for _, s in pairs])


def _plausible(kind: str, text: str) -> bool:
    """Whether a span that the field found has the parts its kind cannot do without."""
    digits = sum(map(str.isdigit, text))
    least, most = {"email": (0, len(text)), "ip": (4, 20), "card": (13, 19), "phone": (7, 15)}[kind]
    needs = {"email": r"\w@\w", "ip": r"\d(?:\.\d+){3}"}.get(kind, r"\d")
    return least <= digits <= most and bool(re.search(needs, text))


def added_spans(texts: list[str], fixed: list[list[tuple[str, int, int]]]) -> list[list[tuple[str, int, int]]]:
    """What the field finds beside the fixed spans; nothing that touches one of them."""
    runs: list[list[re.Match]] = []
    owner = []
    for at, text in enumerate(texts):
        taken = sorted((a, b) for _, a, b in fixed[at])
        edge, last = 0, -2
        for word in _MARKED.finditer(text):
            while edge < len(taken) and taken[edge][1] <= word.start():
                edge += 1
            if edge < len(taken) and taken[edge][0] < word.end():
                continue
            if word.start() != last + 1:
                runs.append([])
                owner.append(at)
            runs[-1].append(word)
            last = word.end()
    found: list[list[tuple[str, int, int]]] = [[] for _ in texts]
    decoded = trained_field().decode([[word[0] for word in run] for run in runs]) if runs else []
    for at, run, states in zip(owner, runs, decoded, strict=True):
        first = 0
        for place in range(1, len(run) + 1):
            if place == len(run) or states[place] != states[first]:
                if states[first]:
                    start, end = run[first].start(), run[place - 1].end()
                    end -= len(texts[at][start:end]) - len(texts[at][start:end].rstrip(",.;:!?\"'"))
                    kind = KINDS[states[first] - 1]
                    if _plausible(kind, texts[at][start:end]):
                        found[at].append((kind, start, end))
                first = place
    return found


def _written(spans: list[tuple[str, int, int]]) -> str:
    ordered = sorted(spans, key=lambda span: (KINDS.index(span[0]), span[1]))
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in ordered)


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its spans as ``kind:start:end`` in code points, end exclusive.

    ``n_email`` to ``n_phone`` count, and ``base_sha256`` digests, the fixed patterns' spans;
    ``spans`` also holds those that the field adds. Null and empty texts have none.
    """
    counts = [f"n_{kind}" for kind in KINDS]
    names = ["doc_id", *counts, "base_sha256", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, texts in chunks(batches):
            fixed = [fixed_spans(text) for text in texts]
            added = added_spans(texts, fixed)
            columns = [pa.array(ids, pa.int64())]
            columns += [pa.array([sum(s[0] == kind for s in spans) for spans in fixed], pa.int64()) for kind in KINDS]
            columns.append(pa.array([hashlib.sha256(_written(spans).encode()).hexdigest() for spans in fixed]))
            columns.append(pa.array([_written(a + b) for a, b in zip(fixed, added, strict=True)]))
            yield pa.RecordBatch.from_arrays(columns, names=names)

    schema = ", ".join(["doc_id long", *[f"{c} long" for c in counts], "base_sha256 string", "spans string"])
    return id_and_text(docs, id_col, text_col).mapInArrow(run, schema)
