"""Pretrained ONNX text models: a sentence encoder and a text generator, both run on padded batches."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import batched
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from deskspark.session import ship_package
from deskspark.sources.tables import read_table

_MAX_MODEL_BYTES = 1 << 30
_INFERENCE_BATCH_SIZE = 64


@dataclass(frozen=True)
class TextModel:
    """A serialized model and tokenizer, whose runtimes are initialized once per Python worker."""

    name: str
    model: bytes
    tokenizer: bytes

    @classmethod
    def load(cls, spark: SparkSession, source: str, data_dir: str = "") -> Self:
        """``source`` is a folder with ``model.onnx`` and ``tokenizer.json``, or a name in the table ``text_models``."""
        if "/" in source:
            file_dfs = (
                spark.read.format("binaryFile").load(f"{source}/{n}")
                for n in ("model.onnx", "tokenizer.json")
            )
            content_dfs = [df.select("content") for df in file_dfs]
        else:
            model_df = read_table(spark, data_dir, "text_models").filter(
                F.col("model_name") == source
            )
            content_dfs = [
                model_df.select(F.col(name).alias("content"))
                for name in ("model_onnx", "tokenizer_json")
            ]
        rows = [
            df.filter(F.length("content") <= _MAX_MODEL_BYTES).first()
            for df in content_dfs
        ]
        if None in rows:
            raise LookupError(
                f"There is no model {source} of at most {_MAX_MODEL_BYTES} bytes"
            )
        return cls(source, *(bytes(row.content) for row in rows))

    def embed(self, texts: Sequence[str], window: int) -> list[np.ndarray | None]:
        """Return each text's mean-pooled, L2-normalised embedding, or None if it has no tokens.

        Texts are encoded in chunks of up to ``window`` tokens.
        """
        chunks = []
        for i, text in enumerate(texts):
            if (
                encoding := self._tokenizer.encode(text or "", add_special_tokens=False)
            ).ids:
                encoding.truncate(
                    window - self._tokenizer.num_special_tokens_to_add(False)
                )
                first_chunk = self._tokenizer.post_process(encoding)
                chunks += [
                    (i, chunk.ids) for chunk in (first_chunk, *first_chunk.overflowing)
                ]
        sums = {}
        for batch in batched(
            sorted(chunks, key=lambda chunk: len(chunk[1])), _INFERENCE_BATCH_SIZE
        ):
            hidden_states, mask = self._run([ids for _, ids in batch], pad_left=False)
            for (i, _), total in zip(
                batch, np.einsum("btd,bt->bd", hidden_states, mask)
            ):
                sums[i] = sums.get(i, 0) + total
        embeddings = {
            i: (total / np.linalg.norm(total)).astype(np.float32)
            for i, total in sums.items()
            if total.any()
        }
        return [embeddings.get(i) for i in range(len(texts))]

    def complete(
        self, prompts: Sequence[str | None], max_tokens: int, end_token: int
    ) -> list[str | None]:
        """Complete each prompt by greedy decoding, stopping at ``end_token`` or after ``max_tokens``.

        Ties are broken by lowest token id. A prompt with no tokens yields None.
        """
        prompt_ids = {
            i: ids
            for i, prompt in enumerate(prompts)
            if (ids := self._tokenizer.encode(prompt or "").ids)
        }
        output_ids = {i: [] for i in prompt_ids}
        for active in batched(
            sorted(prompt_ids, key=lambda i: len(prompt_ids[i])), _INFERENCE_BATCH_SIZE
        ):
            while active and len(output_ids[active[0]]) < max_tokens:
                logits = self._run(
                    [prompt_ids[i] + output_ids[i] for i in active], pad_left=True
                )[0]
                next_ids = dict(
                    zip(
                        active,
                        logits.reshape(len(active), -1, logits.shape[-1])[:, -1]
                        .argmax(axis=1)
                        .tolist(),
                    )
                )
                active = [i for i in active if next_ids[i] != end_token]
                for i in active:
                    output_ids[i].append(next_ids[i])
        return [
            self._tokenizer.decode(output_ids[i]) if i in output_ids else None
            for i in range(len(prompts))
        ]

    def _run(
        self, sequences: list[list[int]], pad_left: bool
    ) -> tuple[np.ndarray, np.ndarray]:
        lengths = np.array([len(sequence) for sequence in sequences])
        mask = (np.arange(lengths.max()) < lengths[:, None])[
            :, :: -1 if pad_left else 1
        ].astype(np.int64)
        ids = np.zeros_like(mask)
        ids[mask > 0] = np.concatenate(sequences)
        inputs = {
            "input_ids": ids,
            "attention_mask": mask,
            "token_type_ids": np.zeros_like(ids),
        }
        return (
            self._session.run(
                None,
                {spec.name: inputs[spec.name] for spec in self._session.get_inputs()},
            )[0],
            mask,
        )

    @cached_property
    def _session(self):
        import onnxruntime

        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        return onnxruntime.InferenceSession(self.model, options)

    @cached_property
    def _tokenizer(self):
        import tokenizers

        tokenizer = tokenizers.Tokenizer.from_buffer(self.tokenizer)
        tokenizer.no_padding()
        tokenizer.no_truncation()
        return tokenizer


def with_embeddings(
    df: DataFrame, text: Column | str, encoder: TextModel, window: int = 256
) -> DataFrame:
    """Add the ``embedding`` of each row's text; see :meth:`TextModel.embed`."""
    broadcast_model = _broadcast_model(df.sparkSession, encoder)

    @F.arrow_udf("array<float>")
    def embed(texts: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_model.value.embed(texts.to_pylist(), window),
            pa.list_(pa.float32()),
        )

    return df.withColumn("embedding", embed.asNondeterministic()(text))


def with_completions(
    df: DataFrame, prompt: Column, generator: TextModel, max_tokens: int, end_token: int
) -> DataFrame:
    """Add the ``completion`` of each row's prompt; see :meth:`TextModel.complete`."""
    broadcast_model = _broadcast_model(df.sparkSession, generator)

    @F.arrow_udf("string")
    def complete(prompts: pa.Array) -> pa.Array:
        return pa.array(
            broadcast_model.value.complete(prompts.to_pylist(), max_tokens, end_token),
            pa.string(),
        )

    return df.withColumn("completion", complete.asNondeterministic()(prompt))


def _broadcast_model(spark: SparkSession, model: TextModel):
    """Broadcast the model. UDFs that use it are marked nondeterministic so Spark does not evaluate them twice per row."""
    ship_package(spark)
    return spark.sparkContext.broadcast(
        TextModel(model.name, model.model, model.tokenizer)
    )
