"""Checkpointed streaming console sink that resumes after the last printed line on restart."""

import logging
from collections.abc import Callable, Iterable, Sequence
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, octet_length, zeroifnull

from tickpane.session import pickle_module_by_value
from tickpane.storage import Folder

pickle_module_by_value(__name__)

Printer = Callable[[str], None]

_LINES_PER_CHECKPOINT = 10_000
_PART_BYTES = 16 * 2**20

_log = logging.getLogger(__name__)


def print_at_once(line: str) -> None:
    """Print to standard output and flush, so that a pipe gets results as soon as they are final."""
    print(line, flush=True)


def format_result_line(key: Column, value_text: Column) -> Column:
    """Format a result as ``(key,value)``."""
    return format_string("(%s,%s)", key, value_text)


class ConsoleSink:
    """Sends lines to a printer and checkpoints its progress in a directory.

    A batch is printed in order, in partitions of about 16 MiB. If it has several partitions,
    :func:`print_at_once` runs on the executors, so that a backlog does not pass through the driver.
    Spark redirects a task's output to its executor's standard error. Any other printer may depend
    on driver state, so it always runs on the driver.

    A printer error or a graceful shutdown produces no duplicates. Lines since the last checkpoint
    are replayed only if a process or task is killed while printing, because standard output cannot
    be written atomically.
    """

    def __init__(self, spark: SparkSession, path: str, printer: Printer):
        self._marks = Folder(spark, path)
        self._printer = printer
        self._own_mark: str | None = None

    def print_batch(
        self, df: DataFrame, text: str, order_by: Sequence[str], batch_id: int
    ) -> None:
        """Print a batch's ``text`` column sorted by ``order_by``, which must be a unique key."""
        checkpoints = (
            tuple(map(int, name.split("-"))) for name in self._marks.names("[0-9]*")
        )
        last_batch_id, marked = max(checkpoints, default=(batch_id, 0))
        marked = marked if last_batch_id == batch_id else 0
        (size_bytes,) = df.agg(zeroifnull(F.sum(octet_length(text) + 1))).first()
        num_partitions = size_bytes // _PART_BYTES + 1
        lines = (
            df.repartitionByRange(num_partitions, *order_by)
            .sortWithinPartitions(*order_by)
            .select(text)
        )
        if num_partitions > 1 and self._printer is print_at_once:
            _log.warning(
                "batch %d has %d bytes of text, so the executors print it",
                batch_id,
                size_bytes,
            )
            self._print_in_tasks(lines, batch_id, marked)
        else:
            self._print_here(lines, batch_id, marked)

    def _print_in_tasks(self, lines: DataFrame, batch_id: int, marked: int) -> None:
        rdd, position = lines.rdd, 0
        # Run one task at a time to preserve order and avoid interleaving on a shared output.
        for partition_id in range(rdd.getNumPartitions()):
            task = partial(_print_partition, self._printer, position, marked)
            position, error = rdd.context.runJob(rdd, task, [partition_id])
            if position > marked:
                self._mark(batch_id, marked := position)
            if error:
                raise error

    def _print_here(self, lines: DataFrame, batch_id: int, marked: int) -> None:
        position = marked
        try:
            for (line,) in islice(lines.toLocalIterator(), marked, None):
                self._printer(line)
                position += 1
                if position - marked == _LINES_PER_CHECKPOINT:
                    self._mark(batch_id, marked := position)
        finally:
            if position > marked:
                self._mark(batch_id, position)

    def _mark(self, batch_id: int, position: int) -> None:
        previous_checkpoint, self._own_mark = self._own_mark, f"{batch_id}-{position}"
        self._marks.publish_text(self._own_mark, "")
        if previous_checkpoint:
            self._marks.remove(previous_checkpoint)


def _print_partition(
    printer: Printer, position: int, marked: int, lines: Iterable[Row]
) -> tuple[int, Exception | None]:
    """Print a partition starting at ``position``, skipping lines before the checkpoint ``marked``.

    Return the position reached and any printer error. The error is not raised, because Spark would
    retry a failed task from its first line.
    """
    for (line,) in lines:
        if position >= marked:
            try:
                printer(line)
            except Exception as error:
                return position, error
        position += 1
    return position, None
