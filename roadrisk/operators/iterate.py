"""Driver loops of distributed rounds: each round's table is written as a reliable checkpoint, so plans and
lineage (and recovery after a lost executor) stay short."""

from __future__ import annotations

from pyspark import StorageLevel

from roadrisk.session import checkpoint_root


class IterationLimitError(RuntimeError):
    """An iterative algorithm hit its round cap before converging."""


class Rounds:
    """Holds the state of a driver loop: checkpoints every round, or persists those in between.

    A round that reads the last one several times multiplies the plan by as much, and with it the driver's memory,
    until the next checkpoint.
    """

    def __init__(self, spark, every: int = 1):
        checkpoint_root(spark)
        self.every = every
        self.count = 0
        self._held: list = []

    def keep(self, df):
        self.count += 1
        if self.count % self.every == 0:
            df = df.checkpoint(eager=True)
        else:
            df = df.persist(StorageLevel.MEMORY_AND_DISK)
        self._held.append(df)
        if len(self._held) > 3:
            self._held.pop(0).unpersist()
        return df

    def release(self):
        for df in self._held:
            df.unpersist()
        self._held = []


