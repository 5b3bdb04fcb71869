"""State cached by Python workers across rows and tasks. All of it is bounded and can be rebuilt."""

from collections.abc import Callable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CACHE_ENTRIES = 250_000
MAX_CACHE_KEY_LENGTH = 64


class BoundedCache(dict):
    """A cache that computes values on a miss and is cleared when full. Long keys are not cached."""

    def __init__(
        self, compute: Callable[[str], object], capacity: int = MAX_CACHE_ENTRIES
    ) -> None:
        super().__init__()
        self._compute, self._capacity = compute, capacity

    def __missing__(self, key: str) -> object:
        value = self._compute(key)
        if len(key) <= MAX_CACHE_KEY_LENGTH:
            if len(self) >= self._capacity:
                self.clear()
            self[key] = value
        return value


def broadcast_tokenizer(
    spark: SparkSession, path: str, factory: Callable[[str], T]
) -> Callable[[], T]:
    """Broadcast a tokenizer file and return a getter for `factory(text)`, built once per worker.

    Only the driver needs the file. Workers retain a broadcast value between tasks, so anything
    stored alongside the text, including caches, is reused by all of a worker's tasks.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"text": Path(path).read_text(encoding="utf-8")}
    )

    def get_or_create() -> T:
        state = broadcast_state.value
        if "built" not in state:
            state["built"] = factory(state["text"])
        return state["built"]

    return get_or_create
