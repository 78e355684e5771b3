"""A language model that mixes the bit predictions of several hashed contexts.

A token is a lower-cased word or the end of the text.  Its code, ``BITS`` bits of its hash, is predicted bit by
bit in three contexts: none, the code of the token before, and the two whole tokens before.  Each context counts
how often training texts went on either way.  The log-odds of the predictions are added with weights that a gate
selects by how often the longest context was met; a last map corrects the mixed probability by how often such
probabilities came true.  Which word of its code a token is, is then predicted by what followed the longest
context and by the words' shares.  A word that nothing else in the training texts has counts as "another word" in
``score``, as in ``base_score``.  In ``bits_per_byte`` it is spelled out byte by byte besides, so that this is the
cost of the whole text (in lower case, whatever space is between words).  A training text's tokens are predicted from all others, so that its score is comparable
with those of held-out texts; only ``n_known`` and ``base_score`` count a token for itself.

Counts of words and of longest contexts cover all training texts and are never held as a whole.  Documents are
dealt into chunks of about ``CHUNK_BYTES``.  Each asks for the counts of its own words and contexts, as sorted hashes
cut into ranges; one group per range adds up what all chunks tell it and answers each.  It also learns weights from all
training tokens whose contexts it has; those of all ranges are averaged by numbers of tokens.

Null and empty texts consist of the end token.  Rows without an id are scored like others.  Repeated rows count
as often as they occur.  An empty table gives an empty result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidewater.llm.tables import documents, prepare
from tidewater.llm.words import hash_spans, mix, pack, pieces, text_bytes, unpack, word_spans
from tidewater.session import stored

BITS = 8
CODES = 1 << BITS
#: Bits of a word's hash that a context's counts tell apart; the first ``BITS`` are its code.
WORD_BITS = 20
#: A context's counts: of itself, then of each longer beginning of the next word's code, then of the next word.
SHIFTS = [*range(WORD_BITS, WORD_BITS - BITS - 1, -1), 0]
CHUNK_BYTES = 6_000_000
#: Runs of neighbouring ids that make up a chunk.  With few, a task asks for few chunks; with more, chunks differ less in size.
RUNS = 4
HELD_TOKENS = 2_500_000
SLICE = 1 << 15
END, START = np.uint64(0xE2D0_0000_0000_0001), np.uint64(0x51A7_0000_0000_0001)
WORDS, CONTEXTS, KINDS, LEARNT = range(4)
#: How much the words' shares count beside what followed the context.
BACKOFF = 0.3

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_FOLD[9:14] = 32
_LOG = np.log(np.arange(256) + 0.4).astype(np.float32)
_SEEN = np.searchsorted([1, 2, 3, 5, 9, 30, 200], np.arange(256), side="right").astype(np.int64)
_STEPS = 24


def tokens(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all tokens, where each text's tokens begin and the last end, all bytes, and each token's span of them."""
    data, at = text_bytes(column)
    starts, ends = word_spans(data, at)
    first = np.searchsorted(starts, at) + np.arange(len(at))
    inside = np.ones(first[-1], bool)
    inside[first[1:] - 1] = False
    hashes = np.full(len(inside), END)
    hashes[inside] = hash_spans(data, starts, ends)
    spans = np.zeros((2, len(inside)), np.int64)
    spans[:, inside] = starts, ends
    return hashes, first, data, spans[0], spans[1]


def context_keys(hashes: np.ndarray, first: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """For each token its context, followed by its own bits; and the token before.

    A context is a hash of the two tokens before and the code of the last of them, ``bits`` bits in all.
    """
    before, last = np.full((2, len(hashes)), START)
    before[1:] = hashes[:-1]
    before[first[:-1]] = START
    last[1:] = before[:-1]
    last[first[:-1]] = START
    both = mix(before * np.uint64(0x9E3779B97F4A7C15) ^ last * np.uint64(0xC2B2AE3D27D4EB4F) >> np.uint64(1))
    context = both >> np.uint64(64 - bits + BITS) << np.uint64(BITS) | before >> np.uint64(64 - BITS)
    return context << np.uint64(WORD_BITS) | hashes >> np.uint64(64 - WORD_BITS), before


def codes(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - BITS)).astype(np.int64)


def merged(keys: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys in order, and the sums of their numbers."""
    order = np.argsort(keys)
    keys, n = keys[order], n[order]
    begin = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    return keys[begin], np.add.reduceat(n, begin)


def followed(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """Counts of sorted context keys by ``SHIFTS``; those of contexts met more than 255 times are scaled down."""
    out = np.empty((len(SHIFTS), len(keys)), np.uint8)
    upto = np.concatenate([[0], np.cumsum(n)])
    for i, shift in enumerate(SHIFTS):
        part = keys >> np.uint64(shift)
        edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
        sums, size = np.diff(upto[edges]), np.diff(edges)
        if i == 0:
            often = np.repeat(sums, size)
            hot = np.flatnonzero(often > 255)
            often = often[hot]
        out[i] = np.repeat(np.minimum(sums, 255).astype(np.uint8), size)
        out[i, hot] = -(-np.repeat(sums, size)[hot] * 255 // often) if len(hot) else 0
    return out


def places(keys: np.ndarray) -> np.ndarray:
    """Each key's place among the sorted distinct keys."""
    order = np.argsort(keys)
    ordered = keys[order]
    out = np.empty(len(keys), np.int32)
    out[order] = np.cumsum(np.concatenate([[False], ordered[1:] != ordered[:-1]]))
    return out


MESSAGE = "kind int, part bigint, chunk bigint, size bigint, total bigint, keys binary, n binary"


def _messages(rows: list[tuple]) -> pa.RecordBatch:
    types = [pa.int32(), *[pa.int64()] * 4, pa.binary(), pa.binary()]
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=[f.split()[0] for f in MESSAGE.split(", ")])


def common_counts(docs: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """How often each code follows each in the training texts, and how often they have each byte."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs, spelled = np.zeros(CODES * CODES, np.int64), np.zeros(256, np.int64)
        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, first, data, _, _ = tokens(piece.column(0))
                code = codes(hashes)
                before = np.concatenate([[0], code[:-1]])
                before[first[:-1]] = int(START) >> 64 - BITS
                pairs += np.bincount(before * CODES + code, minlength=CODES * CODES)
                spelled += np.bincount(_FOLD[data], minlength=256)
        every = np.concatenate([pairs, spelled])
        at = np.flatnonzero(every)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(every[at])], names=["at", "n"])

    out = np.zeros(CODES * CODES + 256)
    for at, n in docs.where("learnt").select("text").mapInArrow(run, "at bigint, n bigint").groupBy("at").agg(F.sum("n")).collect():
        out[at] = n
    return out[: CODES * CODES], out[CODES * CODES :]


def ask(docs: DataFrame, parts: int, bits: int) -> DataFrame:
    """Each chunk's words and contexts by range of hashes, with how often its training texts have them."""

    def cut(kind: int, width: int, chunk: int, keys: np.ndarray, n: np.ndarray) -> Iterator[tuple]:
        keys, n = merged(keys, n)
        part = (keys >> np.uint64(width - 32)) * np.uint64(parts) >> np.uint64(32)
        edges = np.flatnonzero(np.concatenate([[True], part[1:] != part[:-1], [True]]))
        for a, b in zip(edges[:-1].tolist(), edges[1:].tolist()):
            yield kind, int(part[a]), chunk, b - a, 0, pack(np.diff(keys[a:b], prepend=np.uint64(0))), pack(n[a:b].astype(np.uint32))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = defaultdict(list), 0

        def flush() -> Iterator[pa.RecordBatch]:
            for chunk, own in held.items():
                words, contexts, learnt = (np.concatenate(x) for x in zip(*own))
                yield _messages([*cut(WORDS, 64, chunk, words, learnt),
                                 *cut(CONTEXTS, bits + WORD_BITS, chunk, contexts, learnt)])
            held.clear()

        for batch in batches:
            for piece in pieces(batch, "text"):
                hashes, first, *_ = tokens(piece.column(2))
                keys, _ = context_keys(hashes, first, bits)
                learnt = np.repeat(piece.column(1).to_numpy(zero_copy_only=False), np.diff(first)).astype(np.int64)
                chunks = piece.column(0).to_numpy()
                edges = np.flatnonzero(np.concatenate([[True], chunks[1:] != chunks[:-1], [True]]))
                for a, b in zip(edges[:-1], edges[1:]):
                    own = slice(first[a], first[b])
                    held[int(chunks[a])].append((hashes[own].copy(), keys[own].copy(), learnt[own].copy()))
                size += len(hashes)
                if size > HELD_TOKENS:
                    yield from flush()
                    size = 0
        yield from flush()

    return docs.select("chunk", "learnt", "text").mapInArrow(run, MESSAGE)


def log_odds(counts: np.ndarray) -> np.ndarray:
    """For each bit and each code (the last axis), log-odds of the code's own way against the other."""
    out = []
    for bit in range(BITS):
        ways = counts.reshape(*counts.shape[:-1], 2 << bit, -1)
        sums = ways.sum(-1) + 0.4
        odds = np.log(sums / sums.reshape(*sums.shape[:-1], -1, 2)[..., ::-1].reshape(sums.shape))
        out.append(np.repeat(odds, ways.shape[-1], axis=-1).ravel())
    return np.array(out, np.float32)


@dataclass
class Model:
    """Log-odds by code and by pair of codes, masses by code, costs of spelling, weights by bit and gate, and how often
    mixed probabilities came true."""

    plain: np.ndarray
    pairs: np.ndarray
    mass: np.ndarray
    spell: np.ndarray
    total: int
    distinct: int
    weights: np.ndarray
    true: np.ndarray

    def learn(self, keys: np.ndarray, n: np.ndarray, counts: np.ndarray) -> bytes:
        """Weights and last map learnt from all training tokens with the given contexts, ``n`` of each kind."""
        own = Model(**{**vars(self), "weights": self.weights.copy(), "true": self.true.copy()})
        met = np.flatnonzero(n)
        for what in ("weights", "map"):
            for i in range(0, len(met), SLICE):
                at = met[i : i + SLICE]
                before, code = (keys[at] >> np.uint64(k) & np.uint64(CODES - 1) for k in (WORD_BITS, WORD_BITS - BITS))
                # No token counts for itself.
                own.bits(before, code.astype(np.int64), counts[:, at] - np.minimum(counts[:, at], 1), what, n[at])
        return np.concatenate([own.weights.ravel(), own.true.ravel()]).astype(np.float32).tobytes()

    def bits(self, before: np.ndarray, code: np.ndarray, counts: np.ndarray, learn: str = "", times: np.ndarray | None = None) -> np.ndarray:
        """log10 probability of each token's code; ``learn`` adapts the "weights" or the "map" to tokens that come ``times`` times."""
        out, pair = np.ones(len(code)), before.astype(np.int64) * CODES + code
        for bit in range(BITS):
            n, m, w = counts[bit], counts[bit + 1], self.weights[bit]
            x = self.plain[bit][code], self.pairs[bit][pair], _LOG[m] - _LOG[n - m]
            gate = _SEEN[n]
            z = np.clip(w[0][gate] * x[0] + w[1][gate] * x[1] + w[2][gate] * x[2], -12, 12)
            p = 1 / (1 + np.exp(-z))
            step = np.rint(2 * z).astype(np.int64) + _STEPS
            if learn == "weights":
                for k in range(3):
                    w[k] += 0.3 * np.bincount(gate, x[k] * (1 - p) * times, 8) / (100 + np.bincount(gate, times, 8))
            elif learn == "map":
                self.true[bit] += np.bincount(step, times, 2 * _STEPS + 1)
            came = self.true[bit]
            out *= (came[step] + 50 * p) / ((came + came[::-1])[step] + 50)
        return np.log10(out)


def answer(asked: DataFrame, model: Model) -> DataFrame:
    """For each chunk and range the counts of its sorted distinct hashes; sums by code, named in ``chunk``; and what each range learnt."""

    def run(group: pa.Table) -> pa.Table:
        rows: list[tuple] = []
        told: dict[int, list[tuple]] = {WORDS: [], CONTEXTS: []}
        part = group["part"][0].as_py()
        for kind, chunk, size, keys, n in zip(*(group[c].to_pylist() for c in ("kind", "chunk", "size", "keys", "n"))):
            told[kind].append((chunk, np.cumsum(unpack(keys, size, np.uint64), dtype=np.uint64), unpack(n, size, np.uint32)))
        for kind, messages in told.items():
            if not messages:
                continue
            keys, n = merged(np.concatenate([m[1] for m in messages]), np.concatenate([m[2] for m in messages]).astype(np.int64))
            if kind == WORDS:
                code = codes(keys[n > 0])
                total, kinds = np.bincount(code, n[n > 0], CODES), np.bincount(code, minlength=CODES)
                rows += [(KINDS, part, int(c), int(kinds[c]), int(total[c]), None, None) for c in np.flatnonzero(kinds)]
                counts = n[None]
            else:
                counts = followed(keys, n)
                rows.append((LEARNT, part, -1, 0, int(n.sum()), None, model.learn(keys, n, counts)))
            asked_by = defaultdict(list)
            for chunk, own, _ in messages:
                asked_by[chunk].append(own)
            for chunk, own in asked_by.items():
                own = np.unique(np.concatenate(own)) if len(own) > 1 else own[0]
                rows.append((kind, part, chunk, len(own), 0, None, pack(np.ascontiguousarray(counts[:, np.searchsorted(keys, own)]).ravel())))
        return pa.Table.from_batches([_messages(rows)])

    return asked.groupBy("part").applyInArrow(run, MESSAGE)


def untrained(pairs: np.ndarray, spelled: np.ndarray) -> Model:
    """The model before it knows any word or weight."""
    pairs, spelled = pairs.reshape(CODES, CODES), spelled + 1
    weights = np.tile(np.repeat([[0.2], [0.5], [0.7]], 8, axis=1), (BITS, 1, 1)).astype(np.float32)
    return Model(log_odds(pairs.sum(0)), log_odds(pairs).reshape(BITS, -1), np.zeros(CODES), np.log10(spelled / spelled.sum()), 0, 0,
                 weights, np.zeros((BITS, 2 * _STEPS + 1), np.float32))


def trained(model: Model, answers: DataFrame) -> Model:
    """The model with the words' sums by code, and with what all ranges learnt, combined by numbers of tokens."""
    sums, kinds = np.zeros((2, CODES))
    for at, size, total in answers.where(F.col("kind") == KINDS).groupBy("chunk").agg(F.sum("size"), F.sum("total")).collect():
        kinds[at], sums[at] = size, total
    weights, true, tokens = np.zeros(model.weights.size), np.zeros(model.true.size), 0
    for n, values in answers.where((F.col("kind") == LEARNT) & (F.col("total") > 0)).select("total", "n").toLocalIterator():
        own = np.frombuffer(values, np.float32)
        weights, true, tokens = weights + n * own[: weights.size], true + own[weights.size :], tokens + n
    if tokens:
        model.weights = (weights / tokens).reshape(model.weights.shape).astype(np.float32)
        model.true = true.reshape(model.true.shape).astype(np.float32)
    model.mass, model.total, model.distinct = sums + 0.5 * kinds + 0.5, int(sums.sum()), int(kinds.sum())
    return model


@dataclass
class Chunk:
    """The tokens of a chunk's texts and the answers to them; ``own`` is 1 for tokens that were counted themselves."""

    first: np.ndarray
    before: np.ndarray
    code: np.ndarray
    spelled: np.ndarray
    own: np.ndarray
    often: np.ndarray
    places: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Table, answers: pa.Table, model: Model, bits: int) -> Chunk:
        parts, begin = [], 0
        for batch in texts.select(["text", "learnt"]).to_batches():
            for piece in pieces(batch, "text"):
                hashes, first, data, a, b = tokens(piece.column(0))
                keys, before = context_keys(hashes, first, bits)
                cost = np.concatenate([[0], np.cumsum(model.spell[_FOLD[data]])])
                own = np.repeat(piece.column(1).to_numpy(zero_copy_only=False), np.diff(first)).astype(np.uint8)
                spelled = (cost[b] - cost[a] + model.spell[32]).astype(np.float32)
                parts.append((first[:-1] + begin, hashes, codes(before).astype(np.uint8), spelled, own, keys))
                begin += len(hashes)
        first, hashes, before, spelled, own, keys = (np.concatenate(x) for x in zip(*parts))
        parts.clear()
        told = {WORDS: [], CONTEXTS: []}
        for kind, _, size, n in sorted(zip(*(answers[c].to_pylist() for c in ("kind", "part", "size", "n"))), key=lambda r: r[:2]):
            rows = 1 if kind == WORDS else len(SHIFTS)
            told[kind].append(unpack(n, size * rows, np.int64 if kind == WORDS else np.uint8).reshape(rows, size))
        often, counts = (np.concatenate(told[k], axis=1) for k in (WORDS, CONTEXTS))
        return cls(np.append(first, begin), before, codes(hashes).astype(np.uint8), spelled, own, often[0][places(hashes)], places(keys),
                   np.ascontiguousarray(counts.T))

    def slices(self) -> Iterator[tuple[slice, np.ndarray]]:
        """Some tokens at a time, with their contexts' counts, in which no token counts for itself."""
        for i in range(0, len(self.code), SLICE):
            at = slice(i, i + SLICE)
            counts = np.ascontiguousarray(self.counts[self.places[at]].T)
            yield at, counts - np.minimum(counts, self.own[at])


RESULT = "doc_id bigint, n_tokens bigint, n_known bigint, train_tokens bigint, base_score double, score double, bits_per_byte double"


def score_texts(df: DataFrame, learnt: Column) -> DataFrame:
    """Scores of every row (doc_id, text), in log10, learnt from the rows where ``learnt`` is true."""
    prepare(df.sparkSession)
    docs = df.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.coalesce(learnt, F.lit(True)).alias("learnt"),
                     F.coalesce("text", F.lit("")).alias("text"))
    rows, size = docs.agg(F.count("*"), F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()
    chunks = 1 + size // CHUNK_BYTES
    # About one context in eight shares its hash with another, however large the corpus.
    bits = min(64 - WORD_BITS, max(16, (size // 6).bit_length() + 6))
    run = F.call_function("div", F.coalesce("doc_id", F.xxhash64("text")), F.lit(1 + rows // (RUNS * chunks)))
    docs = docs.withColumn("chunk", F.pmod(run, F.lit(chunks)))
    model = untrained(*common_counts(docs))
    told = stored(answer(ask(docs, chunks, bits), model), "context_counts")
    model = trained(model, told)
    answers = told.where(F.col("kind").isin(WORDS, CONTEXTS)).select("chunk", "kind", "part", "size", "n")

    def score(texts: pa.Table, own: pa.Table) -> pa.Table:
        chunk = Chunk.of(texts, own, model, bits)
        c, mixed, spelled = chunk.often, *np.zeros((2, len(chunk.code)))
        base = np.log10((c + 0.5) / (model.total + 0.5 * (model.distinct + 1)))
        for at, counts in chunk.slices():
            code, n = chunk.code[at], c[at] - chunk.own[at]
            p = (counts[-1] + BACKOFF * (n + 0.5) / model.mass[code]) / (counts[-2] + BACKOFF)
            # Hashes are even, so spelling a word out also tells its code, which is already paid for.
            spelled[at] = np.where(n > 0, 0, np.minimum(chunk.spelled[at] + BITS * np.log10(2), 0))
            mixed[at] = model.bits(chunk.before[at], code, counts) + np.log10(p)
        begin = chunk.first[:-1]
        total = np.add.reduceat(mixed, begin)
        return pa.table({
            "doc_id": texts["doc_id"], "n_tokens": np.diff(chunk.first), "n_known": np.add.reduceat((c > 0).astype(np.int64), begin),
            "train_tokens": np.full(len(texts), model.total), "base_score": np.add.reduceat(base, begin), "score": total,
            "bits_per_byte": -(total + np.add.reduceat(spelled, begin)) * np.log2(10) / (texts["bytes"].to_numpy() + 1)})

    texts = docs.select("chunk", "doc_id", "learnt", "text", F.octet_length("text").alias("bytes"))
    return texts.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(score, RESULT)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scores of all documents, learnt from those that aren't held out."""
    held = F.crc32(F.col("doc_id").cast("string")) % 5 == 1
    scored = score_texts(documents(spark, data_dir), ~held)
    return scored.select("doc_id", held.alias("held_out"), *scored.columns[1:])
