"""Fault injection to simulate a node failure at a chosen step of a job."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def stop_at(
    target_class: type, method_name: str, after: bool = False
) -> Iterator[None]:
    """Inject a failure at the first call to a method and assert that the block raises it.

    If `after` is true, the original method runs before the failure is raised.
    """
    original = getattr(target_class, method_name)

    def inject_failure(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError("stopped by the test")

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(target_class, method_name, inject_failure)
        with pytest.raises(Exception, match="stopped by the test"):
            yield
