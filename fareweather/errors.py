"""Failures that stop a job before it publishes anything wrong."""


class JobError(RuntimeError):
    """A job stopped; the tables it had not yet published are as they were."""


class EmptyLoadError(JobError):
    """A load found no usable row and refused to replace a table with nothing."""


class DataCheckError(JobError):
    """Written rows failed a check that must hold before they are published."""


class MissingConfigError(JobError):
    """The session lacks a setting that the job needs on a cluster."""


class TableInUseError(JobError):
    """Another job has written a stream's table, so the stream cannot tell what it holds."""


class ModelRunError(JobError):
    """Some warehouse models failed, and those that depend on them were not built."""

    def __init__(self, failed: list[str], skipped: list[str]) -> None:
        super().__init__(
            f"models failed: {failed}; not built because of them: {skipped}"
        )
        self.failed = failed
        self.skipped = skipped
