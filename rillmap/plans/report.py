"""Job result reporting."""

import logging
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field

logger = logging.getLogger(__name__)


@dataclass
class Report:
    """Counts and non-fatal step errors collected during a job."""

    job: str
    counts: dict[str, int] = field(default_factory=dict)
    errors: dict[str, str] = field(default_factory=dict)

    def count(self, **counts: int) -> None:
        """Record and log counts."""
        self.counts.update(counts)
        logger.info("%s: %s", self.job, counts)

    def fail(self, step: str, message: str) -> None:
        """Record and log an error."""
        self.errors[step] = message
        logger.error("%s: %s: %s", self.job, step, message)

    def include(self, child: "Report") -> None:
        """Merge a child job's counts and errors into this report, prefixed with its job name."""
        self.counts.update(
            {f"{child.job}.{name}": value for name, value in child.counts.items()}
        )
        self.errors.update(
            {f"{child.job}.{step}": message for step, message in child.errors.items()}
        )

    def raise_errors(self) -> None:
        """Raise `RuntimeError` if any step failed, for callers that cannot accept a partial result."""
        if self.errors:
            raise RuntimeError(f"{self.job} failed: {self.errors}")

    def attempt(self, step: str, write_fn: Callable[[], int]) -> None:
        """Run a write step and record its row count, or its error if it fails."""
        with self.isolating(step):
            self.count(**{step: write_fn()})

    @contextmanager
    def isolating(self, step: str) -> Iterator[None]:
        """Catch and record a step's exception so that later steps still run."""
        try:
            yield
        except Exception as error:
            logger.debug("%s: %s failed", self.job, step, exc_info=True)
            first_line = str(error).partition("\n")[0]
            self.fail(step, f"{type(error).__name__}: {first_line}")
