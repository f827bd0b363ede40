"""Tests that a worker caches expensive objects across the tasks of one step and evicts them on the next."""

import weakref

from traitmill.llm.worker_memory import enter_step, get_or_create_cached


def test_cached_object_is_reused_until_step_changes():
    enter_step("first")
    cached_ref = weakref.ref(get_or_create_cached(set, "abc"))
    enter_step("first")
    assert get_or_create_cached(set, "abc") is cached_ref()
    enter_step("second")
    assert cached_ref() is None
