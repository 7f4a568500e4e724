"""Discovery of jobs that run on a directory of input tables.

A job is any public function in ``plans`` or ``streaming`` whose first two parameters are
``spark`` and ``data_dir``. Matching functions are automatically available in the CLI.
"""

import inspect
import pkgutil
from collections.abc import Callable
from importlib import import_module

from pyspark.sql import DataFrame

from tickpane import plans, streaming

Job = Callable[..., DataFrame]


def jobs() -> dict[str, Job]:
    """Return all discovered jobs, keyed and sorted by name."""
    modules = [
        import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    jobs_by_name = {
        name: job
        for module in modules
        for name, job in inspect.getmembers(module, _is_job)
    }
    return dict(sorted(jobs_by_name.items()))


def get_job_summary(job: Job) -> str:
    """Return the first line of the job's docstring."""
    return inspect.getdoc(job).splitlines()[0]


def has_parameter(job: Job, parameter: str) -> bool:
    """Check whether a job accepts a parameter, such as ``folder`` for the tables it manages."""
    return parameter in inspect.signature(job).parameters


def _is_job(member: object) -> bool:
    if not inspect.isfunction(member) or member.__name__.startswith("_"):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
