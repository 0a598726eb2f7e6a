"""Personal data by patterns and a skip-chain conditional random field.

Patterns find what is written in full.  The field then labels every word with a digit or an ``@``:
neighbours in the text and repeated or similar words far apart share potentials, and loopy message
passing settles each document's labels.  So a number that was recognised once is found again where
its punctuation or its prefix is missing.  The field learns from the patterns' own matches.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from histovault.llm.tables import read_table
from histovault.llm.words import text_slices

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
ADDRESS = re.compile(r"(?<![0-9])([0-9]++)\.([0-9]++)\.([0-9]++)\.([0-9]++)")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])++")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
WORD = re.compile(r"\S+")

#: Documents that the field is trained on, about.
TRAINING_DOCUMENTS = 50_000
TRAINING_STEPS, LEARNING_RATE = 400, 0.5
PASSES = 10  # of messages between words
CERTAIN = 0.9  # probability from which a word counts as found
N_FEATURES = 15


def _luhn(digits: str) -> bool:
    values = [int(d) for d in reversed(digits)]
    return (sum(values[::2]) + sum(sum(divmod(2 * d, 10)) for d in values[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    free, at = 0, text.find("@")
    while at >= 0:
        before = text[free:at]
        start = free + len(before.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1) if start < at else None
        free = domain.end() if domain else at + 1
        if domain:
            yield start, free
        at = text.find("@", free)


def find_personal_data(text: str) -> list[tuple[int, int, int]]:
    """Pattern matches as (kind, start, end), sorted."""
    found = [(0, *span) for span in _emails(text)]
    if DIGIT.search(text):
        found += [(1, m.start(), m.end()) for m in ADDRESS.finditer(text) if all(len(p := part.lstrip("0")) < 4 and int(p or 0) <= 255 for part in m.groups())]
        for m in CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "") if m.end() - m.start() < 38 else ""
            if 13 <= len(digits) <= 19 and _luhn(digits):
                found.append((2, m.start(), m.end()))
        if "+" in text:
            found += [(3, m.start(), m.end()) for m in PHONE.finditer(text) if 9 <= len(DIGIT.findall(m[0])) <= 15]
    return found


@dataclass
class Graph:
    """Words of several documents: features, span in the text, pattern's label; links by kind."""

    features: np.ndarray
    labels: np.ndarray
    spans: list[tuple[int, int, int]]  # document, start, end
    chain: np.ndarray  # pairs of neighbours
    skips: np.ndarray  # pairs of repeated or similar words


def _shape(word: str) -> list[bool]:
    digits = len(DIGIT.findall(word))
    return [True, "@" in word, word.count(".") == 3, word.startswith("+"), "(" in word, "-" in word, any(c.isalpha() for c in word), "=" in word or ":" in word, *(low <= digits <= high for low, high in ((1, 2), (3, 3), (4, 6), (7, 8), (9, 12), (13, 19), (20, len(word))))]


def build_graph(texts: list[str], found: list[list[tuple[int, int, int]]]) -> Graph:
    features, labels, spans, chain, skips = bytearray(), [], [], [], []
    for document, (text, known) in enumerate(zip(texts, found)):
        by_start = sorted((start, end, kind + 1) for kind, start, end in known)
        last_end, at, seen, number = -1, 0, {}, 0
        for number, m in enumerate(WORD.finditer(text)):
            word = m[0]
            if "@" not in word and not DIGIT.search(word):
                continue
            while at < len(by_start) and by_start[at][1] <= m.start():
                at += 1
            me = len(labels)
            labels.append(by_start[at][2] if at < len(by_start) and by_start[at][0] < m.end() else 0)
            core = word.strip(".,;:!?\"'<>[]{}")
            start = m.start() + word.find(core)
            spans.append((document, start, start + len(core)))
            features += bytes(_shape(core))
            if last_end == number - 1 and number:
                chain.append((me - 1, me))
            last_end = number
            digits = "".join(DIGIT.findall(word))
            key = core.lower() if "@" in core or len(digits) < 4 else digits
            if key in seen:
                skips.append((seen[key], me))
            seen[key] = me
    pairs = [np.array(x, dtype=np.int64).reshape(-1, 2) for x in (chain, skips)]
    return Graph(np.frombuffer(features, np.uint8).reshape(-1, N_FEATURES), np.array(labels, dtype=np.int64), spans, *pairs)


@dataclass
class Field:
    """Potentials: of features, of neighbours' labels (left, right), of linked words' labels."""

    own: np.ndarray
    chain: np.ndarray
    skip: np.ndarray


def train_field(rows: np.ndarray, counts: np.ndarray) -> Field:
    """Fit by pseudo-likelihood: each word's label given its features and the linked words' labels.

    A row holds a word's features, its left, right and linked neighbours' labels, and its own.
    """
    n = len(KINDS) + 1
    x, left, right, linked, y = np.split(rows.astype(float), np.cumsum([N_FEATURES, n, n, n]), axis=1)
    own, chain, skip = np.zeros((N_FEATURES, n)), np.zeros((n, n)), np.zeros((n, n))
    share = counts[:, None] / max(counts.sum(), 1)
    for _ in range(TRAINING_STEPS if len(rows) else 0):
        logits = x @ own + left @ chain + right @ chain.T + linked @ skip
        p = np.exp(logits - logits.max(1, keepdims=True))
        error = share * (y - p / p.sum(1, keepdims=True))
        own += LEARNING_RATE * (x.T @ error - 1e-4 * own)
        chain += LEARNING_RATE * (left.T @ error + (right.T @ error).T - 1e-4 * chain)
        skip += LEARNING_RATE * (linked.T @ error + (linked.T @ error).T - 1e-4 * skip)
    return Field(own, chain, skip)


def label_words(graph: Graph, field: Field) -> np.ndarray:
    """Label probabilities of all words after loopy message passing."""
    own = graph.features @ field.own
    # Messages along each kind of link, one way and back; none needs more than a row of labels.
    ways = [(links[:, a], links[:, b], np.exp(table)) for links, potentials in ((graph.chain, field.chain), (graph.skips, field.skip)) for a, b, table in ((0, 1, potentials), (1, 0, potentials.T))]
    messages = [np.zeros((len(source), own.shape[1])) for source, _, _ in ways]

    def beliefs() -> np.ndarray:
        total = own.copy()
        for (_, target, _), message in zip(ways, messages):
            np.add.at(total, target, message)
        return total

    for _ in range(PASSES if len(graph.chain) + len(graph.skips) else 0):
        total, sent = beliefs(), []
        for way, (source, _, table) in enumerate(ways):
            known = total[source] - messages[way ^ 1]  # all that the source knows from elsewhere
            new = np.log(np.exp(known - known.max(1, keepdims=True)) @ table)
            sent.append((messages[way] + new - new.max(1, keepdims=True)) / 2)
        messages = sent
    total = beliefs()
    p = np.exp(total - total.max(1, keepdims=True))
    return p / p.sum(1, keepdims=True)


def _training_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    n = len(KINDS) + 1
    for batch in batches:
        for part in text_slices(batch, "text"):
            texts = [t or "" for t in part.column("text").to_pylist()]
            graph = build_graph(texts, [find_personal_data(t) for t in texts])
            one_hot = np.eye(n)[graph.labels]
            left, right, linked = (np.zeros_like(one_hot) for _ in range(3))
            left[graph.chain[:, 1]], right[graph.chain[:, 0]] = one_hot[graph.chain[:, 0]], one_hot[graph.chain[:, 1]]
            for a, b in (graph.skips.T, graph.skips[:, ::-1].T):
                np.add.at(linked, b, one_hot[a])
            rows = np.concatenate([graph.features, left, right, linked, one_hot], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays([pa.array([r.tobytes() for r in rows], pa.binary())], ["row"])


def fit_field(docs: DataFrame) -> Field:
    """Train on a random part of ``docs``, chosen by ``doc_id``, of about TRAINING_DOCUMENTS."""
    part = TRAINING_DOCUMENTS / max(docs.count(), 1)
    sample = docs.filter(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < min(part, 1) * 1_000_000)
    rows = sample.select("text").mapInArrow(_training_rows, "row binary").groupBy("row").count().toPandas()
    width = N_FEATURES + 4 * (len(KINDS) + 1)
    return train_field(np.frombuffer(b"".join(map(bytes, rows["row"])), np.uint8).reshape(-1, width), rows["count"].to_numpy(float))


def _added(graph: Graph, probabilities: np.ndarray) -> Iterator[tuple[int, tuple[int, int, int]]]:
    """Runs of words outside the patterns' matches that the field is certain of."""
    kinds = probabilities[:, 1:].argmax(1)
    sure = (graph.labels == 0) & (probabilities[:, 1:].max(1, initial=0) >= CERTAIN)
    follows = set(graph.chain[:, 1].tolist())
    runs: list[list[int]] = []
    for i in np.flatnonzero(sure).tolist():
        if runs and runs[-1][-1] == i - 1 and i in follows and kinds[i] == kinds[i - 1]:
            runs[-1].append(i)
        else:
            runs.append([i])
    for run in runs:
        document, start, _ = graph.spans[run[0]]
        yield document, (int(kinds[run[0]]), start, graph.spans[run[-1]][2])


def _scan(field: Field) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def digest(found: list[tuple[int, int, int]]) -> str:
        return ",".join(f"{KINDS[kind]}:{start}:{end}" for kind, start, end in found)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch, "text"):
                texts = [t or "" for t in part.column("text").to_pylist()]
                base = [find_personal_data(t) for t in texts]
                every = [list(found) for found in base]
                graph = build_graph(texts, base)
                for document, span in _added(graph, label_words(graph, field)):
                    every[document].append(span)
                made = pd.DataFrame({f"n_{kind}": [sum(f[0] == k for f in found) for found in base] for k, kind in enumerate(KINDS)}, dtype="int64")
                made["base_sha256"] = [sha256(digest(found).encode()).hexdigest() for found in base]
                made["spans"] = [digest(sorted(found)) for found in every]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *(pa.array(made[c]) for c in made)], ["doc_id", *made])

    return run


def scan_personal_data(docs: DataFrame) -> DataFrame:
    """Personal data in every text of ``docs`` (``doc_id``, ``text``), one row per row.

    Columns: n_email, n_ip, n_card, n_phone and base_sha256 of the pattern matches; ``spans`` lists
    those and what the field adds, as kind:start:end by kind, then start.  Null texts are empty.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    return docs.mapInArrow(_scan(fit_field(docs)), "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def document_personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in all documents."""
    return scan_personal_data(read_table(spark, folder, "documents"))
