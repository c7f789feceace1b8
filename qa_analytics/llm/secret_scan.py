"""Find secrets in texts: by pattern, and by a model that knows what surrounds them.

Three patterns find assigned credentials, access key ids and long hexadecimal strings.  A
linear-chain conditional random field then tags every token as the begin of a secret, its inside, or
outside, from the token's shape, its neighbours and the kind of file.  It learns from what
the patterns find in a sample, but sees none of the patterns, so it also finds secrets of similar look
under other names.  The best tags are found by Viterbi search over whole texts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import fresh_dir
from ..sources.tables import load_table
from .textarrays import RangeHash, byte_values, lower_ascii, slices, small_batches, text_bytes

KINDS = ("assign", "access", "hex", "learned")
ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
ASSIGN_LENGTH = 12
#: The end of every long enough assignment; looked for first, since most texts have none.
ASSIGNED = re.compile(r"""[:=]\x20*["']?[A-Za-z0-9+/_.=-]{12}""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

#: The model is fitted on about so many documents, cut into runs of ``RUN`` tokens; of the runs
#: with and without a secret, at most ``FIT_RUNS`` each.  Runs with a token of ``DOUBTFUL`` or more letters
#: and digits that no pattern finds are left out: it may be a secret under another name.
FIT_ROWS, RUN, FIT_RUNS, DOUBTFUL = 10_000, 32, 4_000, 16
ROUNDS, BATCH, STEP, DECAY = 8, 256, 0.05, 1e-4

OUTSIDE, BEGIN, INSIDE = range(3)
#: Numbers of values of each feature; see ``token_features``.
SIZES = np.array([128, 64, 64, 256, 256, 4096, 4096, 128, 128])
OFFSETS = np.cumsum(SIZES) - SIZES
PADDING = int(SIZES.sum())

_CLASS = np.full(256, 4, np.int8)  # 0 to 3: the bytes of tokens
_CLASS[97:123], _CLASS[65:91], _CLASS[48:58], _CLASS[128:] = 0, 1, 2, 3
_SIGN = np.zeros(256, bool)
_SIGN[np.frombuffer(b'=:{}<>;"', np.uint8)] = True


def pattern_spans(text: str) -> list[tuple[int, int, int, int]]:
    """``(start, kind, end, where the secret itself starts)`` of every match, in order."""
    spans = []
    if ASSIGNED.search(text):
        spans += [(m.start(), 0, m.end(), m.start(2)) for m in ASSIGN.finditer(text) if len(m[2]) >= ASSIGN_LENGTH]
    spans += [(m.start(), kind, m.end(), m.start()) for kind, p in ((1, ACCESS), (2, HEX)) for m in p.finditer(text)]
    return sorted(spans)


@dataclass
class Tokens:
    """Runs of letters and digits: places in bytes and characters, and the first token of each text."""

    start: np.ndarray
    end: np.ndarray
    first: np.ndarray
    features: np.ndarray


def find_tokens(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    kind, n = _CLASS[data], len(data)
    solid, edge = kind < 4, np.zeros(n + 1, bool)
    edge[offsets] = True
    begin, finish = solid.copy(), solid.copy()
    begin[1:] &= ~solid[:-1] | edge[1:n]
    finish[:-1] &= ~solid[1:] | edge[1:n]
    start, end = np.flatnonzero(begin), np.flatnonzero(finish) + 1
    first = np.searchsorted(start, offsets)
    return Tokens(start, end, first, token_features(data, kind, start, end, first))


def token_features(data: np.ndarray, kind: np.ndarray, start: np.ndarray, end: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One row of feature numbers for each token.

    Its kinds of characters, changes between them and share of digits, each with its length; the
    characters around it; the words around it; the shape of the word before; and how many of
    the text's tokens have digits and how many signs it has, as marks of data and code.
    """
    def count(marks: np.ndarray) -> np.ndarray:
        total = np.zeros(len(marks) + 1, np.int64)
        np.cumsum(marks, out=total[1:])
        return total

    size = end - start
    length = np.minimum(np.log2(size + 1) * 1.4, 7).astype(np.int64)
    counts = [count(kind == k) for k in range(4)]
    inside = [c[end] - c[start] for c in counts]
    shape = sum((c > 0).astype(np.int64) << i for i, c in enumerate(inside)) * 8 + length
    changes = count(kind[1:] != kind[:-1])
    changed = np.minimum(changes[end - 1] - changes[start], 7)
    digits = inside[2] * 7 // np.maximum(size, 1)
    text = np.repeat(np.arange(len(first) - 1), np.diff(first))
    head = np.zeros(len(start) + 1, bool)
    head[first] = True
    before = np.where(head[:-1] | (start == 0), 0, data[np.maximum(start - 1, 0)])
    after = np.where(head[1:], 0, data[np.minimum(end, len(data) - 1)])
    word = (RangeHash.of(byte_values(lower_ascii(data))).between(start, end) % np.uint64(4095)).astype(np.int64) + 1
    earlier = lambda x: np.where(head[:-1], 0, np.roll(x, 1))
    later = lambda x: np.where(head[1:], 0, np.roll(x, -1))
    many = np.maximum(np.diff(first), 1)
    numbers = np.minimum(np.bincount(text, inside[2] > 0, len(many)) * 16 // many, 3).astype(np.int64)
    signs = _SIGN[data]
    sign_share = np.minimum((np.add.reduceat(np.append(signs, False), start[np.minimum(first[:-1], len(start) - 1)]) if len(start) else
                             np.zeros(len(many))) * 8 // many, 3).astype(np.int64)
    file = (numbers * 4 + sign_share)[text] * 8 + length
    return np.stack([shape, changed * 8 + length, digits * 8 + length, before, after, earlier(word), later(word),
                     earlier(shape), file], 1) + OFFSETS


def token_labels(tokens: Tokens, text: int, secrets: list[tuple[int, int]], place: np.ndarray) -> np.ndarray:
    """Tags of one text's tokens, for secrets that lie at the given characters; ``place`` counts characters by byte."""
    a, b = tokens.first[text], tokens.first[text + 1]
    begin, end = place[tokens.start[a:b]], place[tokens.end[a:b]]
    tags = np.zeros(b - a, np.int8)
    for start, stop in sorted(secrets, reverse=True):
        held = np.flatnonzero((begin >= start) & (end <= stop))
        tags[held[:1]], tags[held[1:]] = BEGIN, INSIDE
    return tags


def character_places(data: np.ndarray) -> np.ndarray:
    """The number of characters before each byte."""
    total = np.zeros(len(data) + 1, np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=total[1:])
    return total


@dataclass
class Field:
    """Weights of begin and inside against outside for each feature value, and of every pair of neighbouring tags."""

    weights: np.ndarray
    change: np.ndarray

    def scores(self, features: np.ndarray) -> np.ndarray:
        total = np.zeros((len(features), 3), np.float32)
        for column in features.T:
            total[:, 1:] += self.weights[column]
        return total

    def decode(self, scores: np.ndarray, first: np.ndarray) -> np.ndarray:
        """The best tags of each text (Viterbi search), whose tokens start at ``first``.

        Where no neighbours could make up for a token's lead as outside, that tag is certain and the search
        falls into short independent stretches, which are searched together, step by step.
        """
        t, tags = self.change, np.zeros(len(scores), np.int8)
        # The least that the tag outside can gain against another one from its neighbours, if it has any.
        spare = np.minimum((t[:, :1] - t).min(0), 0) + np.minimum((t[:1].T - t.T).min(0), 0)
        open_tokens = (scores[:, 1:] >= spare[1:]).any(1)
        head = np.zeros(len(scores) + 1, bool)
        head[first] = True
        before = np.append(False, open_tokens[:-1])
        start = np.flatnonzero(open_tokens & (~before | head[:-1]))
        stop = np.flatnonzero(open_tokens & (~np.append(open_tokens[1:], False) | head[1:])) + 1
        order = np.argsort(start - stop, kind="stable")
        start, stop = start[order], stop[order]
        size = stop - start
        back = np.zeros((len(scores), 3), np.int8)
        best = scores[start] + np.where(head[start], 0, 1)[:, None] * t[OUTSIDE]
        for step in range(1, size.max(initial=0)):
            going = np.searchsorted(-size, -step)
            way = best[:going, :, None] + t
            back[start[:going] + step] = way.argmax(1)
            best[:going] = way.max(1) + scores[start[:going] + step]
        best += np.where(head[stop], 0, 1)[:, None] * t[:, OUTSIDE]
        tag = best.argmax(1)
        for step in range(size.max(initial=0) - 1, -1, -1):
            going = np.searchsorted(-size, -step)
            at = start[:going] + step
            tags[at] = tag[:going]
            tag[:going] = back[at, tag[:going]]
        return tags


def _log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis, keepdims=True)
    return np.log(np.exp(x - top).sum(axis)) + top.squeeze(axis)


def fit_field(features: np.ndarray, tags: np.ndarray) -> Field:
    """Maximum likelihood by gradient steps, for runs ``(run, token, feature)`` and their tags."""
    field = Field(np.zeros((PADDING + 1, 2), np.float64), np.zeros((3, 3)))
    rng = np.random.default_rng(5)
    state = [(np.zeros_like(p), np.zeros_like(p)) for p in (field.weights, field.change)]
    done = 0
    for _ in range(ROUNDS):
        order = rng.permutation(len(features))
        for at in range(0, len(order), BATCH):
            x, y = features[order[at:at + BATCH]], tags[order[at:at + BATCH]]
            runs, length = y.shape
            score = np.zeros((runs, length, 3))
            score[:, :, 1:] = field.weights[x].sum(2)
            ahead, behind = score.copy(), np.zeros_like(score)
            for i in range(1, length):
                ahead[:, i] += _log_sum(ahead[:, i - 1, :, None] + field.change, 1)
                j = length - 1 - i
                behind[:, j] = _log_sum(field.change + (score[:, j + 1] + behind[:, j + 1])[:, None], 2)
            total = _log_sum(ahead[:, -1], 1)[:, None, None]
            wrong = np.exp(ahead + behind - total) - np.eye(3)[y]
            pairs = np.exp(ahead[:, :-1, :, None] + field.change + (score + behind)[:, 1:, None] - total[..., None]).sum((0, 1))
            np.subtract.at(pairs, (y[:, :-1].ravel(), y[:, 1:].ravel()), 1)
            per_feature = np.stack([np.bincount(x.ravel(), np.repeat(wrong[:, :, k].ravel(), x.shape[2]), PADDING + 1) for k in (1, 2)], 1)
            done += 1
            for weight, gradient, (mean, square) in zip((field.weights, field.change), (per_feature, pairs), state):
                gradient = gradient / runs + DECAY * weight
                mean += 0.1 * (gradient - mean)
                square += 0.01 * (gradient ** 2 - square)
                weight -= STEP * (mean / (1 - 0.9 ** done)) / (np.sqrt(square / (1 - 0.99 ** done)) + 1e-6)
    return Field(field.weights.astype(np.float32), field.change.astype(np.float32))


def learn_secrets(docs: DataFrame) -> Field | None:
    """A model of the secrets that the patterns find in a sample of ``docs``; none if they find nothing there."""
    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            data, offsets = text_bytes(batch.column("text"))
            tokens, place = find_tokens(data, offsets), character_places(data)
            digits = np.append(0, np.cumsum(_CLASS[data] == 2))
            digits, size = digits[tokens.end] - digits[tokens.start], tokens.end - tokens.start
            doubtful = (size >= DOUBTFUL) & (digits > 0) & (digits < size)
            rows = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                shift = place[offsets[i]]
                tags = token_labels(tokens, i, [(s + shift, end + shift) for _, _, end, s in pattern_spans(text or "")], place)
                for at in range(0, len(tags), RUN):
                    held = slice(tokens.first[i] + at, tokens.first[i] + min(at + RUN, len(tags)))
                    x, y = tokens.features[held], tags[at:at + RUN]
                    if (doubtful[held] & (y == OUTSIDE)).any():
                        continue
                    y = np.pad(y, (0, RUN - len(x)))
                    x = np.pad(x.astype(np.int16), ((0, RUN - len(x)), (0, 0)), constant_values=PADDING).tobytes()
                    rows.append((x, y.tobytes(), bool(y.any()), hashlib.md5(x).digest()))
            yield pa.RecordBatch.from_arrays([pa.array([r[c] for r in rows], t) for c, t in enumerate(
                (pa.binary(), pa.binary(), pa.bool_(), pa.binary()))], names=["x", "y", "secret", "draw"])

    part = min(1.0, FIT_ROWS / max(docs.count(), 1))
    path = fresh_dir(docs.sparkSession, "secrets")
    # The sample is small, and the driver gets up to FIT_RUNS rows of each partition.
    (docs.select("text").sample(part, seed=11).mapInArrow(runs, "x binary, y binary, secret boolean, draw binary")
     .repartition(4, "draw").write.parquet(f"{path}/runs"))
    found = docs.sparkSession.read.parquet(f"{path}/runs").coalesce(4)
    drawn = [r for held in (True, False) for r in found.where(F.col("secret") == held).orderBy("draw").limit(FIT_RUNS).collect()]
    if not drawn or not drawn[0]["secret"]:
        return None
    x = np.stack([np.frombuffer(r["x"], np.int16).reshape(RUN, -1) for r in drawn]).astype(np.int64)
    return fit_field(x, np.stack([np.frombuffer(r["y"], np.int8) for r in drawn]))


def learned_spans(field: Field, data: np.ndarray, offsets: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """For each text that the model finds secrets in: their first and last characters."""
    tokens, place = find_tokens(data, offsets), character_places(data)
    tags = field.decode(field.scores(tokens.features), tokens.first)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(tokens.first))
    held = np.flatnonzero(tags)
    opens = (tags[held] == BEGIN) | (np.diff(held, prepend=-2) > 1) | (np.diff(text[held], prepend=-1) != 0)
    closes = np.append(opens[1:], True)[:len(held)]
    spans: dict[int, list[tuple[int, int]]] = {}
    for a, b in zip(held[opens], held[closes]):
        shift = place[offsets[text[a]]]
        spans.setdefault(int(text[a]), []).append((int(place[tokens.start[a]] - shift), int(place[tokens.end[b]] - shift)))
    return spans


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan_secrets(docs: DataFrame) -> DataFrame:
    """``(doc_id, n_assign, n_access, n_hex, base_sha256, spans)`` for every row of ``docs``.

    ``spans`` lists the secrets of the text as ``kind:start:end`` (characters, end exclusive, the whole match),
    ordered by start and then as in ``KINDS``; ``base_sha256`` is the hash of the same list without the learned
    ones.  Learned spans that overlap a pattern's are left out.  ``docs`` needs ``doc_id`` and
    ``text``; others are ignored.  A null text is an empty one, without secrets; repeated rows and ids are
    scanned one by one, and an empty table gives no rows.
    """
    small_batches(docs.sparkSession)
    texts = docs.select("doc_id", F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    field = learn_secrets(texts)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "text"):
            learned = learned_spans(field, *text_bytes(batch.column("text"))) if field else {}
            rows = []
            for i, text in enumerate(batch.column("text").to_pylist()):
                base = [s[:3] for s in pattern_spans(text)]
                more = [(a, 3, b) for a, b in learned.get(i, ()) if not any(a < end and start < b for start, _, end in base)]
                kinds = [kind for _, kind, _ in base]
                rows.append((*(kinds.count(k) for k in range(3)), hashlib.sha256(_joined(base).encode()).hexdigest(),
                             _joined(sorted(base + more))))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *(pa.array(c) for c in zip(*rows))],
                                             names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    return texts.mapInArrow(scan, f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, n_assign long, n_access long, "
                                  "n_hex long, base_sha256 string, spans string")


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets in the stored documents."""
    return scan_secrets(load_table(spark, base_dir, "documents"))
