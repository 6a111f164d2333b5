"""Streaming model inference. Each job stores its checkpoint and result under one directory."""

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pulseloom.functions.signal import all_finite
from pulseloom.models.classifier import BeatClassifier
from pulseloom.models.novelty import NoveltyModel
from pulseloom.models.store import model_from_dict, load_model, to_json
from pulseloom.operators.beats import with_beat_class
from pulseloom.operators.messages import (
    extract_feature_vectors,
    repartition_if_underutilized,
)
from pulseloom.operators.moments import Moments, compute_group_moments
from pulseloom.sources.files import Journal
from pulseloom.sources.scratch import cached
from pulseloom.sources.sinks import AppendOnlyFolder
from pulseloom.streaming.runner import get_batch_name, create_stream_writer

SCORES_SCHEMA = "partition_id int, msg_offset bigint, label string, novelty double"
PREDICTIONS_SCHEMA = (
    "partition_id int, msg_offset bigint, batch_no bigint, trained_on bigint, "
    "beat_class string, predicted_class string"
)

_MESSAGE_COLUMNS = ("partition_id", "msg_offset", "label")


class NoveltyScorer:
    """Scores each usable, non-constant signal with the novelty model saved at `model_uri`."""

    def __init__(self, spark: SparkSession, uri: str, model_uri: str):
        self._spark = spark
        self._uri = uri
        self._model_uri = model_uri

    def start(self, log_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Load the latest model, then start or resume the query."""
        model = load_model(self._spark, self._model_uri, NoveltyModel)
        scores_df = extract_feature_vectors(log_df, *_MESSAGE_COLUMNS).select(
            *_MESSAGE_COLUMNS, model.novelty().alias("novelty")
        )
        writer = create_stream_writer(scores_df, f"{self._uri}/checkpoint", every)
        return writer.start(f"{self._uri}/result", "parquet")

    def result(self) -> DataFrame:
        """Return the scores written so far."""
        return self._spark.read.schema(SCORES_SCHEMA).parquet(f"{self._uri}/result")


class OnlineClassifier:
    """Classifies each batch with a model trained on earlier batches, then trains on its labels.

    No beat is predicted by a model trained on it, so the stored predictions measure accuracy
    without leakage. Model state is saved per batch, so a replayed batch is not trained on twice.
    """

    def __init__(self, spark: SparkSession, uri: str, label_codes: DataFrame):
        self._checkpoint = f"{uri}/checkpoint"
        self._label_codes = label_codes
        self._learnt = Journal(spark, f"{uri}/model")
        self._sink = AppendOnlyFolder(spark, f"{uri}/result", PREDICTIONS_SCHEMA)

    def start(self, log_df: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start or resume the query."""
        return (
            create_stream_writer(log_df, self._checkpoint, every)
            .foreachBatch(self._predict_then_learn)
            .start()
        )

    def result(self) -> DataFrame:
        """Return the predictions so far; they are null until a labelled beat has been seen."""
        return self._sink.read()

    def classifier(self) -> BeatClassifier:
        """Return the model trained on all batches so far."""
        return BeatClassifier.from_moments(self._moments_after(len(self._learnt) - 1))

    def _moments_after(self, batch_id: int) -> dict[str, Moments]:
        serialized = json.loads(self._learnt.get(batch_id)) if batch_id >= 0 else {}
        return {
            class_name: model_from_dict(Moments, moments)
            for class_name, moments in serialized.items()
        }

    def _predict_then_learn(self, batch_df: DataFrame, batch_id: int) -> None:
        class_moments = self._moments_after(batch_id - 1)
        beats_df = extract_feature_vectors(
            repartition_if_underutilized(batch_df), *_MESSAGE_COLUMNS
        )
        with cached(
            with_beat_class(beats_df, self._label_codes, spread_by="msg_offset")
        ) as labelled_df:
            predictions_df = labelled_df.withColumns(
                {
                    "batch_no": F.lit(batch_id),
                    "trained_on": F.lit(
                        sum(moments.count for moments in class_moments.values())
                    ),
                    "predicted_class": BeatClassifier.from_moments(
                        class_moments
                    ).predicted_class(),
                }
            )
            self._sink.append(
                get_batch_name(beats_df.sparkSession, self._checkpoint, batch_id),
                predictions_df,
            )
            training_df = labelled_df.filter(all_finite(F.col("vector")))
            for class_name, batch_moments in compute_group_moments(
                training_df, F.col("beat_class")
            ).items():
                class_moments[class_name] = (
                    class_moments.get(class_name, Moments()) + batch_moments
                )
        self._learnt.offer(batch_id, to_json(class_moments))
