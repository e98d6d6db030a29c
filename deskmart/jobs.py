"""Job discovery: a job is any public function whose first two parameters are `spark` and `data_dir`.

Readers such as `read_staged` share that signature and are excluded by their `read_` prefix.
"""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame

Job = Callable[..., DataFrame]

JOB_PACKAGES = (
    "plans",
    "ingest",
    "marts",
    "quality",
    "dashboard",
    "reports",
    "changes",
    "streaming",
    "learning",
)


def all_jobs() -> dict[str, Job]:
    """Return all jobs keyed by name, in package order."""
    jobs = {}
    for package_name in JOB_PACKAGES:
        package = importlib.import_module(f"deskmart.{package_name}")
        for module_info in pkgutil.iter_modules(
            package.__path__, f"{package.__name__}."
        ):
            members = vars(importlib.import_module(module_info.name))
            jobs |= {
                name: member
                for name, member in members.items()
                if _is_job(member, module_info.name)
            }
    return jobs


def _is_job(member: object, module_name: str) -> bool:
    return (
        inspect.isfunction(member)
        and member.__module__ == module_name
        and not member.__name__.startswith(("_", "read_"))
        and list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]
    )
