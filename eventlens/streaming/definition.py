"""Refusing to resume an output folder with another job, or with parameters that would mix up its results."""

import inspect
import json
from collections.abc import Callable
from functools import wraps
from typing import ParamSpec

from eventlens.functions.time import Duration, as_timedelta
from eventlens.paths import SharedPath
from eventlens.sources.feeds import Feed
from eventlens.streaming.job import INTERNAL, Job

P = ParamSpec("P")


def resumable(build: Callable[P, Job]) -> Callable[P, Job]:
    """Record a job function's name and parameters in its ``output`` folder, and hold later calls to them.

    Sources may move, and ``lateness`` and ``max_lead`` may be tuned. Adding or removing the lateness limit
    counts as a change, because it changes what the job's state looks like.
    """
    signature = inspect.signature(build)

    @wraps(build)
    def checked(*args: P.args, **kwargs: P.kwargs) -> Job:
        call = signature.bind(*args, **kwargs)
        call.apply_defaults()
        definition = {"job": build.__name__}
        for name, value in call.arguments.items():
            kind = signature.parameters[name].annotation
            if name == "lateness":
                definition["limits_lateness"] = value is not None
            elif kind in (Duration, Duration | None) and name != "max_lead":
                definition[name] = None if value is None else str(as_timedelta(value))
            elif kind in (int, Feed) or name == "reports":
                definition[name] = value.name if kind is Feed else value

        record = (
            SharedPath(call.arguments["spark"], call.arguments["output"])
            / INTERNAL
            / "definition.json"
        )
        if (
            record.exists()
            and (recorded := json.loads(record.read_text())) != definition
        ):
            raise ValueError(
                f"{call.arguments['output']} belongs to {recorded}; use a new folder for {definition}"
            )
        job = build(*args, **kwargs)
        if not record.exists():
            record.create_text(json.dumps(definition))
        return job

    return checked
