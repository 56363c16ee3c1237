"""Named jobs.  Each job reads the raw tables of a data folder and returns a
DataFrame; jobs with an output table also have a writer taking an output
folder.  Jobs whose result can be stated in SQL keep that SQL in a ``.sql``
file in the ``sql`` folder of their package, named after the job; tests
compare the two.
"""

from __future__ import annotations

from importlib import resources

# Packages whose ``sql`` folder holds job statements.
_SQL_PACKAGES = ("minecart.plans", "minecart.streaming")


def _sql_files():
    for package in _SQL_PACKAGES:
        folder = resources.files(package).joinpath("sql")
        for p in folder.iterdir():
            if p.name.endswith(".sql"):
                yield p.name[:-4], p


def reference_sql(name: str) -> str:
    """The SQL statement of a job, for engines that register the raw tables as views."""
    for job, path in _sql_files():
        if job == name:
            return path.read_text()
    raise KeyError(name)


def sql_names() -> list[str]:
    """Jobs that have a SQL statement."""
    return sorted(job for job, _ in _sql_files())
