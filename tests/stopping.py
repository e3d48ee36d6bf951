"""Fault injection helpers that simulate a process crash partway through a job."""

from __future__ import annotations

from cellframe.storage.table import ChangeStep, StepListener


class Stopped(Exception):
    pass


def stop_at(step: ChangeStep) -> StepListener:
    def on_step(current_step: ChangeStep) -> None:
        if current_step is step:
            raise Stopped

    return on_step


def stop_after_call(monkeypatch, target: object, name: str, call: int = 1) -> None:
    """Patch the named function to run normally, then raise ``Stopped`` after its ``call``-th call completes."""
    original, results = getattr(target, name), []

    def wrapper(*args, **kwargs):
        result = original(*args, **kwargs)
        results.append(result)
        if len(results) == call:
            raise Stopped
        return result

    monkeypatch.setattr(target, name, wrapper)
