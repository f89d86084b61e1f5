"""Inject a failure at a chosen point in a job to simulate a process crash."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from emberline import files


@contextmanager
def stopped_before_publishing(fragment: str) -> Iterator[None]:
    """Inject a failure before publishing a path containing `fragment`, and expect it to raise."""
    original_publish = files.publish

    def publish_or_fail(spark, staging_path: str, path: str) -> None:
        if fragment in path:
            raise RuntimeError("stopped on purpose")
        original_publish(spark, staging_path, path)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(files, "publish", publish_or_fail)
        with pytest.raises(Exception, match="stopped on purpose"):
            yield
