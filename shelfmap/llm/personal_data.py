"""Personal data in texts: exact patterns, and a conditional random field for what they miss.

The patterns find addresses and numbers written in their standard form.  A linear-chain
conditional random field over the shapes of words, trained from a few labelled lines, adds
those written otherwise: phone numbers without a country code, addresses with a port, cards
side by side.
"""

from __future__ import annotations

import hashlib
import re
from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfmap.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
#: Labels of words.  Cards and phone numbers may take several words, so they have one label for the first and one for the rest.
LABELS = ("other", "email", "ip", "card", "card+", "phone", "phone+")

#: Lines to learn from, with personal data in braces.  All people, addresses and numbers are invented.
LABELLED_LINES = """
Reach the office on {phone:(020) 555-0143} until five.
Tel: {phone:(415) 555-0199}
Fax {phone:(212) 555-0101}, phone {phone:(212) 555-0102}.
Phone: {phone:415-555-0123} or write to {email:jo.doe@mail.example.com} today.
Ring {phone:646-555-0177}; ask for room 214.
His number is {phone:503.555.0188} and he answers at night.
Mobile {phone:0151 555 0134} (evenings)
Bureau: {phone:01 55 50 12 34}
Telefon {phone:030 5550 1234} oder Zimmer 12
Llame al {phone:91 555 01 23} antes del 14 de mayo
Call {phone:+1 (808) 555-0166} now
or {phone:+44 20 5550 1234} from abroad
Hotline {phone:+49 30 5550123} is free
{email:first.last@example.org} wrote on 12 May
Mail {email:sales+eu@shop.example.com}, please.
contact={email:admin@localhost}
Send it to {email:ann.27@mail3.example.com} or {email:lee99@post2.example.org}.
<{email:kim@example.net}> wrote at 10:45
from {email:root@db-server} on line 17
Follow @example99 and @news2024 there.
Server {ip:10.20.30.40} is down since 09:30.
connect to {ip:192.0.2.17}:8080 first
http://{ip:198.51.100.7}/index.html
{ip:203.0.113.9}/24 is reserved
ping {ip:192.0.2.1}, then {ip:192.0.2.2}.
Card {card:4111111111111111} expires 09/27
Cards {card:4111111111111111} {card:5500005555555559} were used
{card:5500005555555559} {card:4012888888881881} {card:4111111111111111}
Pay with {card:4012 8888 8888 1881} before 2025.
The card {card:6011 0009 9013 9424} is on file
Use {card:3782 822463 10005} or cash: 120 dollars
number {card:4012-8888-8888-1881} was refused
{card:4111.1111.1111.1111} is typed with dots
Order 4111111111111112 was sent with 5500005555555550 in 2 boxes.
Parcel 1234567890123456 9876543210987654 is late
Version 4.0. and 3.11.2 of 2024-05-17 run on 64 cores.
Licence 2.0, section 4.2.1, page 117 to 120
In 1998 and 1999 they sold 1,250 and 1,310 units.
Rows 12 45 78 91 23 and 7 8 9 10 11 12
100 200 300 400 500 600
1200 1350 1425 1500 1610
3.14 2.71 1.41 1.73 0.57
The sum of 120-150 and 30-45 is less than 555-1000
ISBN 978-3-16-148410-0 costs 24.90
token 8ef5f278dec875d2b96fdf291615913d21aee5ca is old
key "04dbebab91ab85687d33eeaaf9ac699e1188f962" 40 characters
At 10:30 on 17/05/2024 (or 18.05.2024) room 3-114 opens.
A 3% rise, 5th place, 2nd row, 1st of 12
Chapter (12) item (3) note (117) 45
UUID 123e4567-e89b-12d3-a456-426614174000 and build 20240517
Invoice 2024-0517-33 over 1.250,00 euros, due in 30 days
Oracle 12.2.0.1.0 and 19.3.0.0.0 were patched
Flight 815 left gate 23 at 16:42 with 324 people
Population: 8,336,817 in 2020, 8,175,133 in 2010
0 1 1 2 3 5 8 13 21 34
2020 2021 2022 2023
""".strip()

_MARKED = re.compile(r"\{(email|ip|card|phone):([^}]*)\}")
_WORD = re.compile(r"[^\x20\x09-\x0D]+")
#: A word that can belong to personal data, and the part of it that does: no marks around it, but brackets of numbers.
_TELLING = re.compile(r"[^\x20\x09-\x0D0-9@]*+[0-9@][^\x20\x09-\x0D]*+")
_CORE = re.compile(r"(?:\+?\(?[0-9]|[A-Za-z0-9_])(?:.*[A-Za-z0-9)])?", re.S)
#: The part of a labelled word that is the address itself.
_ADDRESS = {"email": re.compile(r"[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)*+"), "ip": re.compile(r"[0-9]++(?:\.[0-9]++){3}")}

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++)*+")
_DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
_DIALLED = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def _is_valid(kind: str, text: str) -> bool:
    """Whether a number can be one of its kind: parts up to 255, a right check digit, a possible length."""
    if kind == "ip":
        parts = re.findall("[0-9]+", text)[:4]
        return len(parts) == 4 and all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in parts)
    digits = re.sub("[^0-9]", "", text)
    if kind == "card":
        return 14 <= len(digits) <= 19 and _passes_luhn(digits)
    return kind == "email" or 10 <= len(digits) <= 15


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """``(start, kind number, end)`` of the standard forms, in time that grows with the text only.

    Equal to the leftmost non-overlapping matches of one regular expression per kind, of
    which those that aren't valid are dropped.
    """
    spans, done, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            spans.append((start, 0, done))
        else:
            done = at + 1
        at = text.find("@", done)
    for run in _DOTTED.finditer(text):
        if run[0].count(".") > 2:
            parts = list(re.finditer("[0-9]+", run[0]))
            spans += [(run.start() + four[0].start(), 1, run.start() + four[3].end())
                      for four in (parts[i: i + 4] for i in range(0, len(parts) - 3, 4))]
    spans += [(m.start(), 2, m.end()) for m in _DIGITS.finditer(text) if m.end() - m.start() > 13]
    spans += [(m.start(), 3, m.end()) for m in _DIALLED.finditer(text)]
    return sorted(s for s in spans if _is_valid(KINDS[s[1]], text[s[0]: s[2]]))


def _shape(word: str) -> str:
    """Lengths of the runs of digits and ``a`` for runs of letters, with the marks between them: ``(020)`` gives ``(3)``."""
    letters = re.sub(r"[^\W\d_]+", "a", word[:80])
    return re.sub(r"[0-9]+", lambda run: str(len(run[0])), letters)


def _traits(word: str) -> list[str]:
    """What the model sees of a word."""
    core = _CORE.search(word)
    core = core[0] if core else word[:80]
    digits = re.sub("[^0-9]", "", core)
    traits = ["shape " + _shape(core), f"digits {min(len(digits), 20)}", f"first {core[0] if core[0] in '+(0' else ''}"]
    if "@" in core[1:]:
        traits.append("address")
    if 13 < len(digits) < 20 and not re.search("[^0-9 .-]", core):
        traits.append(f"card {_passes_luhn(digits)}")
    if re.match(r"[0-9]{1,3}(\.[0-9]{1,3}){3}(?![.0-9])", core):
        traits.append("quad")
    return traits


def _labels_of(chain: list[tuple[str, int]], marks: list[tuple[int, int, str]]) -> Iterator[int]:
    """The label of each word of a chain, given the marked spans of its text."""
    last = None
    for word, at in chain:
        mark = next((m for m in marks if at < m[1] and at + len(word) > m[0]), None)
        yield LABELS.index(mark[2] + "+" * (mark == last)) if mark else 0
        last = mark


class ShapeTagger:
    """A linear-chain conditional random field over the shapes of a word and of its neighbours.

    Only words with a digit or an ``@`` can carry a label, so chains are runs of such words
    and each is decoded alone, without loss.
    """

    def __init__(self, lines: str = LABELLED_LINES, steps: int = 250, rate: float = 0.1, penalty: float = 0.02):
        chains, labels = [], []
        for line in lines.splitlines():
            pieces = _MARKED.split(line)  # text, kind, marked text, text, ...
            text = "".join(piece for i, piece in enumerate(pieces) if i % 3 != 1)
            ends = np.cumsum([0 if i % 3 == 1 else len(piece) for i, piece in enumerate(pieces)])
            marks = [(ends[i - 1], ends[i], pieces[i - 1]) for i in range(2, len(pieces), 3)]
            for chain in _chains(text):
                chains.append([word for word, _ in chain])
                labels.append(list(_labels_of(chain, marks)))
        self.traits: dict[str, int] = {}
        found = [[self._seen(c, i, True) for i in range(len(c))] for c in chains]
        self._fit(found, labels, steps, rate, penalty)

    def _seen(self, chain: Sequence[str], i: int, learn: bool = False) -> list[int]:
        names = _traits(chain[i])
        names += ["before " + (_shape(chain[i - 1]) if i else ""), "after " + (_shape(chain[i + 1]) if i + 1 < len(chain) else "")]
        if learn:
            return [self.traits.setdefault(name, len(self.traits)) for name in names]
        return [self.traits[name] for name in names if name in self.traits]

    def _fit(self, chains: list[list[list[int]]], labels: list[list[int]], steps: int, rate: float, penalty: float) -> None:
        """Maximise the likelihood of the labels, less a penalty on large weights, by Adam steps."""
        k, n, longest = len(LABELS), len(chains), max(2, *map(len, chains))
        seen, gold, there = np.zeros((n, longest, len(self.traits))), np.zeros((n, longest, k)), np.zeros((n, longest), bool)
        for c, (chain, marks) in enumerate(zip(chains, labels)):
            for t, (traits, label) in enumerate(zip(chain, marks)):
                seen[c, t, traits], gold[c, t, label], there[c, t] = 1, 1, True
        steps_told = np.einsum("nti,ntj->ij", gold[:, :-1], gold[:, 1:])
        weights = [np.zeros((len(self.traits), k)), np.zeros((k, k))]
        means, squares = [np.zeros_like(w) for w in weights], [np.zeros_like(w) for w in weights]
        total = lambda a, axis: np.log(np.exp(a - a.max(axis, keepdims=True)).sum(axis)) + a.max(axis)
        for step in range(1, steps + 1):
            score = seen @ weights[0]
            ahead, back = score.copy(), np.zeros_like(score)
            for t in range(1, longest):
                ahead[:, t] += np.where(there[:, t, None], total(ahead[:, t - 1, :, None] + weights[1], 1), 0)
            for t in range(longest - 2, -1, -1):
                back[:, t] = np.where(there[:, t + 1, None], total(weights[1] + (score + back)[:, t + 1, None, :], 2), 0)
            share = np.exp(ahead + back - total(ahead + back, 2)[:, :, None]) * there[:, :, None]
            pairs = ahead[:, :-1, :, None] + weights[1] + (score + back)[:, 1:, None, :]
            pairs = np.exp(pairs - total(pairs.reshape(n, longest - 1, -1), 2)[:, :, None, None]) * there[:, 1:, None, None]
            slopes = [np.einsum("ntf,ntk->fk", seen, gold - share), steps_told - pairs.sum((0, 1))]
            for i, slope in enumerate(slopes):
                slope -= penalty * weights[i]
                means[i] = 0.9 * means[i] + 0.1 * slope
                squares[i] = 0.99 * squares[i] + 0.01 * slope ** 2
                weights[i] += rate * (means[i] / (1 - 0.9 ** step)) / (np.sqrt(squares[i] / (1 - 0.99 ** step)) + 1e-8)
        self.weights, self.moves = weights

    def decode(self, chains: list[list[str]]) -> list[np.ndarray]:
        """The likeliest labels of each chain, all chains advancing together word by word."""
        if not chains:
            return []
        order = sorted(range(len(chains)), key=lambda c: -len(chains[c]))
        lengths = np.array([len(chains[c]) for c in order])
        firsts = np.concatenate([[0], np.cumsum(lengths)])
        scores, known = np.empty((firsts[-1], len(LABELS))), {}
        at = 0
        for c in order:
            chain = chains[c]
            for i, word in enumerate(chain):
                key = (chain[i - 1] if i else None, word, chain[i + 1] if i + 1 < len(chain) else None)
                if key not in known:
                    known[key] = self.weights[self._seen(chain, i)].sum(0)
                scores[at] = known[key]
                at += 1
        came_from = np.zeros(scores.shape, np.int8)
        for t in range(1, lengths[0]):
            rows = firsts[: np.searchsorted(-lengths, -t)] + t  # chains that have a word t
            options = scores[rows - 1][:, :, None] + self.moves
            came_from[rows] = options.argmax(1)
            scores[rows] += options.max(1)
        labels = np.zeros(len(scores), np.int8)
        labels[firsts[1:] - 1] = scores[firsts[1:] - 1].argmax(1)
        for t in range(lengths[0] - 1, 0, -1):
            rows = firsts[: np.searchsorted(-lengths, -t)] + t
            labels[rows - 1] = came_from[rows, labels[rows]]
        decoded = [None] * len(chains)
        for place, c in enumerate(order):
            decoded[c] = labels[firsts[place]: firsts[place + 1]]
        return decoded


def _chains(text: str) -> list[list[tuple[str, int]]]:
    """Runs of neighbouring words with a digit or ``@``, each word with its position."""
    chains, end = [], -1
    for m in _TELLING.finditer(text):
        if end < 0 or text[end: m.start()].strip(" \t\n\x0b\f\r") or "\n" in text[end: m.start()]:
            chains.append([])
        chains[-1].append((m[0], m.start()))
        end = m.end()
    return chains


def _tagged_spans(chain: list[tuple[str, int]], labels: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """Spans of a labelled chain, without the marks around them."""
    open_kind = None
    for (word, at), label in zip(chain, labels):
        kind = LABELS[label].rstrip("+")
        core = _ADDRESS.get(kind, _CORE).search(word)
        if open_kind and (kind != open_kind or not LABELS[label].endswith("+")):
            yield start, KINDS.index(open_kind), end
            open_kind = None
        if label and core:
            if open_kind is None:
                open_kind, start = kind, at + core.start()
            end = at + core.end()
    if open_kind:
        yield start, KINDS.index(open_kind), end


def _found(tagger: ShapeTagger):
    names = ["doc_id", *(f"n_{kind}" for kind in KINDS), "base_sha256", "spans", "n_added"]
    listed = lambda spans: ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            chains = [_chains(text) for text in texts]
            labels = iter(tagger.decode([[w for w, _ in chain] for of_text in chains for chain in of_text]))
            rows = []
            for text, of_text in zip(texts, chains):
                base = pattern_spans(text)
                added = []
                starts = [start for start, _, _ in base]
                reach = list(accumulate((end for _, _, end in base), max, initial=0))
                for chain in of_text:
                    for start, kind, end in _tagged_spans(chain, next(labels)):
                        if reach[bisect_left(starts, end)] <= start and _is_valid(KINDS[kind], text[start: end]):
                            added.append((start, kind, end))
                counts = [sum(s[1] == kind for s in base) for kind in range(len(KINDS))]
                rows.append((*counts, hashlib.sha256(listed(base).encode()).hexdigest(), listed(sorted(base + added)), len(added)))
            columns = list(zip(*rows)) or [()] * 7
            yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, pa.int64()) for c in columns[:4]),
                                              *(pa.array(c, pa.string()) for c in columns[4:6]), pa.array(columns[6], pa.int64())], names)
    return run


def personal_data(docs: DataFrame, tagger: ShapeTagger | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find email addresses, IP addresses, payment cards and phone numbers in every text.

    Returns one row per input row: its id, the number of standard forms of each kind
    (``n_email, n_ip, n_card, n_phone``), a digest of their list, ``spans`` with the
    additions of the tagger, and their number ``n_added``.  A list has ``kind:start:end`` in
    code points, the end exclusive, by start and then kind.  Additions never overlap a
    standard form, and they must be valid too: a card needs its check digit.

    Null counts as empty and has no spans.  Rows may repeat ids or have none; other columns
    are ignored.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    counts = ", ".join(f"n_{kind} long" for kind in KINDS)
    return rows.mapInArrow(_found(tagger or ShapeTagger()), f"doc_id long, {counts}, base_sha256 string, spans string, n_added long")


def personal_data_in_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document."""
    return personal_data(read_table(spark, tables_dir, "documents"))
