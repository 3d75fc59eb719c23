"""Retrain on labelled files as they arrive, while a scoring stream serves the latest model version."""

import logging
import threading
import time
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql.streaming import StreamingQuery

from visitsift.ml.classifier import SpamClassifier
from visitsift.ml.recipes import SHALLOW, TrainingConfig
from visitsift.ml.registry import ModelRegistry, UnknownModelError
from visitsift.sources import tables, training_file
from visitsift.sources.topics import Topic
from visitsift.streaming import scorers
from visitsift.streaming.runs import MicroBatch, StreamRun

logger = logging.getLogger(__name__)

_POLL_SECONDS = 0.25


class TrainerAndScorer:
    """Training and scoring streams that share only the model registry. Exiting a ``with`` block stops both.

    The scorer starts automatically once ``has_version`` returns true.
    """

    def __init__(
        self,
        trainer: StreamingQuery,
        has_version: Callable[[], bool],
        start_scorer: Callable[[], StreamingQuery],
    ):
        self.trainer = trainer
        self._has_version = has_version
        thread_pool = ThreadPoolExecutor(1)
        self._scorer = thread_pool.submit(self._start_when_possible, start_scorer)
        thread_pool.shutdown(wait=False)

    def __enter__(self) -> "TrainerAndScorer":
        return self

    def __exit__(self, *exc_info: object) -> None:
        self.trainer.stop()
        if scorer := self._scorer.result():
            scorer.stop()

    def scorer(self, timeout: float | None) -> StreamingQuery:
        """Return the scorer once started. Raises after ``timeout`` seconds, or if the trainer stops without a model."""
        scorer = self._scorer.result(timeout)
        if scorer is None:
            raise self.trainer.exception() or UnknownModelError(
                "the trainer stopped before it had made a model"
            )
        return scorer

    def catch_up(self) -> None:
        """Block until both streams have processed all available input. Raises if there is still no model."""
        self.trainer.processAllAvailable()
        if not self._has_version():
            raise UnknownModelError(
                "none of the labelled files so far holds a usable line, so there is no model"
            )
        self.scorer(timeout=None).processAllAvailable()

    def _start_when_possible(
        self, start_scorer: Callable[[], StreamingQuery]
    ) -> StreamingQuery | None:
        while not self._has_version():
            if not (self.trainer.isActive and threading.main_thread().is_alive()):
                return None
            time.sleep(_POLL_SECONDS)
        return start_scorer()


def train_on_arrival(
    input_dir: str,
    registry: ModelRegistry,
    name: str,
    folder: str,
    run: StreamRun,
    config: TrainingConfig = SHALLOW,
) -> StreamingQuery:
    """Publish one model version for each batch of labelled CSV files that arrives in ``input_dir``.

    Only new files are read; training warm-starts from the latest version and reuses its scaler. A replayed batch does
    not publish twice, and a batch with no valid lines publishes nothing. Rejected lines are quarantined in ``folder``.
    """
    validate = (
        training_file.admit_strictly
        if config.standardize
        else training_file.admit_with_defaults
    )

    def retrain(batch: MicroBatch) -> None:
        if registry.published(name, batch.name):
            return
        examples = validate(
            training_file.with_line_ids(batch.rows), f"{folder}/{batch.name}"
        )
        if examples.isEmpty():
            logger.warning("the new files in %s hold no usable line", input_dir)
            return
        current_model = registry.load(name) if registry.versions(name) else None
        model = SpamClassifier(
            recipe=config, idCol="line_id", initialModel=current_model
        ).fit(examples)
        registry.publish(name, model.network, batch.name)

    return run.for_each_batch(
        tables.file_stream_reader(registry.spark).text(input_dir), retrain
    )


def retrain_while_scoring(
    input_dir: str,
    visits: Topic,
    replies: Topic,
    registry: ModelRegistry,
    name: str,
    folder: str,
    trigger_interval: str = "10 seconds",
    config: TrainingConfig = SHALLOW,
) -> TrainerAndScorer:
    """Start the trainer without blocking. The scorer starts once a model version exists; messages queue until then."""
    trainer_run = StreamRun(f"{folder}/trainer", trigger_interval)
    scorer_run = StreamRun(f"{folder}/scorer", trigger_interval)
    return TrainerAndScorer(
        train_on_arrival(
            input_dir, registry, name, f"{folder}/intake", trainer_run, config
        ),
        lambda: bool(registry.versions(name)),
        lambda: scorers.score_with_current_version(
            visits, replies, registry, name, scorer_run
        ),
    )
