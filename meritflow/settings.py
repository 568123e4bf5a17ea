"""Tuning settings read from the Spark session. They affect work distribution, never results."""

from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Setting:
    """An integer setting read from the Spark configuration."""

    key: str
    default: int

    def of(self, spark: SparkSession) -> int:
        return int(spark.conf.get(self.key, str(self.default)))


# Groups are never split in tables up to this row count: the extra stages would cost more than they
# save.
SMALL_TABLE_ROWS = Setting("spark.meritflow.smallTableRows", 100_000)

# Groups above this row count are split regardless of the number of shuffle partitions.
MAX_TASK_ROWS = Setting("spark.meritflow.maxTaskRows", 4_000_000)

# Lookup tables up to this in-memory size are broadcast.
BROADCAST_BYTES = Setting("spark.meritflow.broadcastBytes", 32 * 2**20)

# Sheets up to this row count are always written as a single file.
SINGLE_FILE_ROWS = Setting("spark.meritflow.singleFileRows", 100_000)

# If 1, tasks publish sheets directly when PyArrow can access the output folder. If 0, or if only
# Hadoop can access it, Spark writes the files and the driver moves them to their final paths.
TASKS_PUBLISH = Setting("spark.meritflow.tasksPublish", 1)

# Maximum number of interdependent inserts that one task replays at a time.
REPLAY_ROWS = Setting("spark.meritflow.replayRows", 250_000)

# Rule tables above this row count are rejected. This bounds all data held per stream or subject.
MAX_RULES = Setting("spark.meritflow.maxRules", 1_000)
