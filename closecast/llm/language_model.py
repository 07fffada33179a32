"""Train a maximum-entropy language model on a corpus and score texts with it.

A text is tokenized into its ASCII-lowercased words plus an end token. All tokens are counted
exactly by their 64-bit hashes and assigned ids in a vocabulary table that stays distributed. A
token's id is both its model output index and its representation in histories, so counted tokens
never collide. Tokens with the same prefix get adjacent ids and therefore share word classes.
Out-of-vocabulary (OOV) tokens map to a single token whose probability is its smoothed frequency,
regardless of history. Every text thus has a probability comparable to the unigram baseline.

Training makes one pass over the corpus in a few steps. In each step, tasks run gradient descent on
their own partition, starting from the same broadcast weights, and Spark averages their updates.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from closecast.llm import batches, corpus, exchange
from closecast.llm.batches import Words
from closecast.llm.corpus import DOC_KEY, DOC_KEY_FIELDS
from closecast.llm.maxent import Lexicon, Predictor, ModelShape
from closecast.sources.folders import Folder, staging_folder

# Additive smoothing: the pseudocount added to every token, including the OOV token.
SMOOTHING = 0.1

END_TOKEN = 0
NUM_TOKEN_PREFIXES = 1 << 16
TRAINING_BYTES_PER_TASK = 256 << 20

_BYTES_PER_DISTINCT_TOKEN = 24
_UPDATE_BLOCK_ROWS = 1024

_COUNT_DTYPE = np.dtype([("hash", "i8"), ("count", "u4"), ("beginning", "u2")])
_REQUEST_DTYPE = np.dtype([("hash", "i8")])
_RESPONSE_DTYPE = np.dtype([("hash", "i8"), ("output", "i8")])
_SCORE_FIELDS = "n_tokens long, n_known long, base_score double, score double"


@dataclass(frozen=True)
class LanguageModel:
    """A predictor and its vocabulary. ``counts`` holds each training token's ``hash``, ``count``
    and id (``output``). Ids are contiguous from 0, and the next id represents all OOV tokens.
    """

    counts: DataFrame
    train_tokens: int
    distinct_tokens: int
    predictor: Predictor

    @property
    def lexicon(self) -> Lexicon:
        return self.predictor.lexicon


def train(
    docs: DataFrame,
    shape: ModelShape = ModelShape(),
    steps: int = 3,
    learning_rate: float = 0.2,
) -> LanguageModel:
    """Train a model on the full text of every row. Duplicate rows count once per occurrence.

    With empty input, every token is OOV and every score is 0. Counts are exact; weights vary
    slightly with row order and partitioning.
    """
    texts = docs.select(corpus.doc_id(), corpus.text_bytes())
    total_bytes = corpus.total_bytes(texts)
    num_cores = docs.sparkSession.sparkContext.defaultParallelism
    num_tasks = max(num_cores, total_bytes // (steps * TRAINING_BYTES_PER_TASK))
    with staging_folder(docs.sparkSession) as staging:
        model = _initialize_model(
            corpus.store(_count_tokens(texts, total_bytes), staging), shape
        )
        id_dtype = np.promote_types(
            np.uint32, np.min_scalar_type(model.distinct_tokens)
        )

        def encode(token_ids: np.ndarray, bounds: np.ndarray) -> dict:
            bodies = (
                token_ids[a:b].astype(id_dtype).tobytes() for a, b in pairwise(bounds)
            )
            return {"body": pa.array(bodies, pa.binary())}

        encoded = corpus.store(
            _map_outputs(docs, model, encode, "body binary"), staging
        )
        shard_id = F.pmod(F.xxhash64("doc_id", F.length("body")), F.lit(steps))
        for step in range(steps):
            shard = encoded.filter(shard_id == step).coalesce(num_tasks)
            _apply_mean_update(
                shard,
                id_dtype,
                model.predictor,
                learning_rate / (step + 1) ** 0.5,
                staging,
            )
    return model


def score(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Score each input row, returning ``doc_id``, ``n_tokens``, the in-vocabulary token count
    (``n_known``), and the text's log10 probability under the smoothed unigram baseline
    (``base_score``) and the model (``score``). An empty or null text contains only the end token.
    """
    predictor_bc = corpus.BroadcastModel(docs.sparkSession, model.predictor)
    oov_id = model.distinct_tokens
    total_mass = model.train_tokens + SMOOTHING * (model.distinct_tokens + 1)

    def score_batch(token_ids: np.ndarray, bounds: np.ndarray) -> dict:
        return _compute_scores(
            token_ids, bounds, predictor_bc.value, oov_id, total_mass
        )

    return _map_outputs(docs, model, score_batch, _SCORE_FIELDS)


def _map_outputs(
    docs: DataFrame,
    model: LanguageModel,
    build_columns: Callable[[np.ndarray, np.ndarray], dict],
    fields: str,
) -> DataFrame:
    """Return each row's ``doc_id`` and the columns ``build_columns`` derives from its token ids."""
    distinct_texts = exchange.DistinctTexts(docs)
    oov_id = model.distinct_tokens
    chunks = distinct_texts.chunks()
    estimated_records = (
        distinct_texts.total_bytes // _BYTES_PER_DISTINCT_TOKEN + model.distinct_tokens
    )
    num_buckets = corpus.hash_bucket_count(
        docs, estimated_records, exchange.BUCKET_RECORDS
    )

    def process_chunk(rows: pa.Table, chunk_vocab: np.ndarray) -> pa.Table:
        order = np.argsort(chunk_vocab["hash"])
        hashes = chunk_vocab["hash"][order]
        vocab_ids = chunk_vocab["output"][order]
        results = []
        for batch in batches.iter_slices([rows]):
            tokens = _TokenBatch(batch)
            token_ids = batches.lookup_sorted(hashes, vocab_ids, tokens.hashes, oov_id)[
                tokens.place
            ]
            keys = {name: batch[name] for name in (*DOC_KEY, "doc_id")}
            results.append(pa.table(keys | build_columns(token_ids, tokens.bounds)))
        return pa.concat_tables(results)

    requests = exchange.build_requests(chunks, _distinct_tokens, num_buckets).groupBy(
        "address"
    )
    vocab = model.counts.select(
        F.pmod("hash", F.lit(num_buckets)).alias("bucket"), "hash", "output"
    )
    responses = requests.cogroup(vocab.groupBy("bucket")).applyInArrow(
        _lookup_token_ids, exchange.MESSAGE_FIELDS
    )
    schema = f"{DOC_KEY_FIELDS}, doc_id long, {fields}"
    return distinct_texts.per_row(
        exchange.apply_responses(
            chunks, responses, _RESPONSE_DTYPE, process_chunk, schema
        )
    ).drop(*DOC_KEY)


class _TokenBatch:
    """Tokenized texts: the distinct token ``hashes`` and each token's index into them (``place``).

    The hashes are sorted so that lookups scan the vocabulary in order.
    """

    def __init__(self, rows: pa.Table | pa.RecordBatch):
        words = Words.of(rows["body"])
        lowercased = batches.lower_case(words.data)
        ends = words.bounds[1:]
        hashes = np.insert(words.hashes(lowercased).view(np.int64), ends, END_TOKEN)
        self.hashes, self.place = batches.factorize_sorted(hashes)
        self.bounds = words.bounds + np.arange(len(words.bounds))
        self._words, self._spelling = words, lowercased

    def counts(self) -> np.ndarray:
        words = self._words
        lowercased = self._spelling
        ends = self._words.bounds[1:]
        second_bytes = lowercased[np.minimum(words.starts + 1, words.ends - 1)].astype(
            int
        )
        prefixes = np.zeros(len(self.hashes), np.uint64)
        prefixes[self.place] = np.insert(
            lowercased[words.starts] + 256 * second_bytes, ends, 0
        )
        fields = (
            self.hashes,
            np.bincount(self.place),
            batches.mix64(prefixes) % NUM_TOKEN_PREFIXES,
        )
        return np.rec.fromarrays(fields, dtype=_COUNT_DTYPE)


def _merge_counts(counts: np.ndarray) -> list[np.ndarray]:
    hashes, inverse = batches.factorize_sorted(np.ascontiguousarray(counts["hash"]))
    prefixes = np.zeros(len(hashes), np.int32)
    prefixes[inverse] = counts["beginning"]
    return [hashes, np.bincount(inverse, counts["count"]).astype(np.int64), prefixes]


def _count_tokens(texts: DataFrame, total_bytes: int) -> DataFrame:
    num_buckets = corpus.hash_bucket_count(
        texts, total_bytes // _BYTES_PER_DISTINCT_TOKEN, exchange.BUCKET_RECORDS
    )

    def count_partition(
        partition: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in batches.coalesce_batches(partition, 2 * exchange.CHUNK_BYTES):
            counts = np.concatenate(
                [_TokenBatch(batch).counts() for batch in batches.iter_slices([chunk])]
            )
            counts = np.rec.fromarrays(_merge_counts(counts), dtype=_COUNT_DTYPE)
            bucket_ids = exchange.hash_bucket(counts["hash"], num_buckets)
            yield from exchange.serialize_records(counts, bucket_ids).to_batches()

    def sum_counts(parcels: pa.Table) -> pa.Table:
        return pa.table(
            _merge_counts(exchange.deserialize_records(parcels, _COUNT_DTYPE)[0]),
            list(_COUNT_DTYPE.names),
        )

    partial_counts = texts.select("body").mapInArrow(
        count_partition, exchange.MESSAGE_FIELDS
    )
    return partial_counts.groupBy("address").applyInArrow(
        sum_counts, "hash long, count long, beginning int"
    )


def _initialize_model(counts: DataFrame, shape: ModelShape) -> LanguageModel:
    """Build an untrained model, assigning token ids by prefix, descending count and hash.

    Only the sizes of *runs* (tokens with the same prefix and count) are collected to the driver.
    The number of runs grows at most with the square root of the corpus size. Each run is split into
    hash ranges so that ids are assigned in parallel.
    """
    run_key = ["beginning", "count"]
    size = F.count("*").alias("size")
    runs = counts.groupBy(*run_key).agg(size).toArrow()
    runs = runs.sort_by([("beginning", "ascending"), ("count", "descending")])
    sizes = runs["size"].to_numpy()
    frequencies = runs["count"].to_numpy()
    total_tokens = int(sizes @ frequencies)
    vocab_size = int(sizes.sum())
    run_offsets = runs.select(run_key).append_column(
        "first", pa.array(batches.lengths_to_offsets(sizes)[:-1])
    )

    range_bits = corpus.hash_bucket_count(
        counts, vocab_size, exchange.BUCKET_RECORDS
    ).bit_length()
    tokens = counts.withColumn("stretch", F.shiftright("hash", 64 - range_bits))
    range_offset = F.sum("size").over(
        Window.partitionBy(*run_key).orderBy("stretch")
    ) - F.col("size")
    hash_ranges = (
        tokens.groupBy(*run_key, "stretch").agg(size).withColumn("before", range_offset)
    )
    hash_ranges = hash_ranges.join(
        counts.sparkSession.createDataFrame(run_offsets), run_key
    )
    position = (
        F.row_number().over(Window.partitionBy(*run_key, "stretch").orderBy("hash")) - 1
    )
    vocab = tokens.join(hash_ranges.hint("merge"), [*run_key, "stretch"]).select(
        "hash", "count", (F.col("first") + F.col("before") + position).alias("output")
    )

    masses = np.append(sizes * (frequencies + SMOOTHING), SMOOTHING)
    predictor = Predictor.untrained(shape, masses, np.append(sizes, 1))
    return LanguageModel(corpus.store(vocab), total_tokens, vocab_size, predictor)


def _apply_mean_update(
    texts: DataFrame,
    id_dtype: np.dtype,
    predictor: Predictor,
    learning_rate: float,
    staging: Folder,
) -> None:
    """Add the mean of the tasks' updates to each weight row, weighted by how often each task used it.
    The ``body`` column holds each text's token ids, encoded as ``id_dtype``.
    """
    shape = predictor.shape
    predictor_bc = corpus.BroadcastModel(texts.sparkSession, predictor)
    update_dtype = np.dtype(
        [("row", "i4"), ("uses", "f4"), ("weights", "f2", shape.width)]
    )

    def train_partition(
        partition: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        local_predictor = predictor_bc.value.working_copy()
        use_counts = np.zeros(len(local_predictor.weights), np.float32)
        for batch in batches.iter_slices(partition):
            data, bounds = batches.flatten_binary(batch["body"])
            local_predictor.learn(
                data.view(id_dtype).astype(np.int64),
                bounds // id_dtype.itemsize,
                use_counts,
                learning_rate,
            )
        used_rows = np.flatnonzero(use_counts)
        for start, stop in pairwise(
            batches.run_bounds(used_rows // _UPDATE_BLOCK_ROWS)
        ):
            rows = used_rows[start:stop]
            deltas = local_predictor.weights[rows] - predictor_bc.value.weights[rows]
            updates = np.rec.fromarrays(
                [rows, use_counts[rows], deltas], dtype=update_dtype
            )
            yield from exchange.serialize_records(
                updates, rows // _UPDATE_BLOCK_ROWS
            ).to_batches()

    def average_updates(
        key: tuple[pa.Scalar], group: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((_UPDATE_BLOCK_ROWS, shape.width))
        use_counts = np.zeros(_UPDATE_BLOCK_ROWS)
        for payload in (value.as_py() for batch in group for value in batch["records"]):
            updates = np.frombuffer(payload, update_dtype)
            rows = updates["row"] % _UPDATE_BLOCK_ROWS
            sums[rows] += updates["weights"] * updates["uses"][:, None]
            use_counts[rows] += updates["uses"]
        rows = np.flatnonzero(use_counts)
        first_row = key[0].as_py() * _UPDATE_BLOCK_ROWS
        fields = rows + first_row, use_counts[rows], sums[rows] / use_counts[rows, None]
        yield from exchange.serialize_records(
            np.rec.fromarrays(fields, dtype=update_dtype), 0 * rows
        ).to_batches()

    task_updates = texts.select("body").mapInArrow(
        train_partition, exchange.MESSAGE_FIELDS
    )
    averaged = task_updates.groupBy("address").applyInArrow(
        average_updates, exchange.MESSAGE_FIELDS
    )
    blocks = corpus.store(averaged, staging).toArrow()["records"]
    predictor_bc.pickled.destroy()
    for means in (np.frombuffer(block.as_py(), update_dtype) for block in blocks):
        predictor.weights[means["row"]] += means["weights"]


def _distinct_tokens(rows: pa.Table) -> np.ndarray:
    word_hashes = (
        Words.of(batch["body"]).lower_case_hashes()
        for batch in batches.iter_slices([rows])
    )
    return batches.distinct(
        np.concatenate([*word_hashes, [np.uint64(END_TOKEN)]])
    ).view(_REQUEST_DTYPE)


def _lookup_token_ids(parcels: pa.Table, counts: pa.Table) -> pa.Table:
    requests, senders = exchange.deserialize_records(parcels, _REQUEST_DTYPE)
    counts = counts.sort_by("hash")
    hashes = requests["hash"]
    token_ids = batches.lookup_sorted(
        counts["hash"].to_numpy(), counts["output"].to_numpy(), hashes, -1
    )
    responses = np.rec.fromarrays(
        [hashes[token_ids >= 0], token_ids[token_ids >= 0]], dtype=_RESPONSE_DTYPE
    )
    return exchange.serialize_records(responses, senders[token_ids >= 0])


def _compute_scores(
    token_ids: np.ndarray,
    bounds: np.ndarray,
    predictor: Predictor,
    oov_id: int,
    total_mass: float,
) -> dict:
    is_known = token_ids != oov_id
    distinct_ids, inverse = batches.factorize_sorted(token_ids)
    base_scores = np.log10(predictor.lexicon.masses_of(distinct_ids) / total_mass)[
        inverse
    ]
    log_prob_known = np.log10(1 - SMOOTHING / total_mass) if is_known.any() else 0.0
    model_scores = log_prob_known + predictor.log_probabilities(
        token_ids, bounds
    ) / np.log(10)
    return {
        "n_tokens": np.diff(bounds),
        "n_known": batches.segment_sums(is_known, bounds),
        "base_score": batches.segment_sums(base_scores, bounds),
        "score": batches.segment_sums(
            np.where(is_known, model_scores, base_scores), bounds
        ),
    }
