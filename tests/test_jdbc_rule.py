"""The stored-table JDBC read: only a missing table reads as empty, every other failure stops the job.

No database is involved; a stand-in reader raises errors shaped like driver exceptions
(made up for the test) so the decision rule itself is exercised.
"""

import pytest

from jobpulse.sources import jdbc_io, tables


class _JavaError:
    def __init__(self, state, cause=None):
        self._state, self._cause = state, cause

    def getSQLState(self):
        return self._state

    def getCause(self):
        return self._cause


class _DriverError(Exception):
    def __init__(self, java_exception):
        super().__init__("driver error")
        self.java_exception = java_exception


class _Reader:
    def __init__(self, error):
        self.error = error

    def jdbc(self, *args, **kwargs):
        raise self.error


class _Session:
    """Delegates to a real session except for ``read``, whose jdbc call fails."""

    def __init__(self, spark, error):
        self._spark, self.read = spark, _Reader(error)

    def createDataFrame(self, *args, **kwargs):
        return self._spark.createDataFrame(*args, **kwargs)


def test_missing_table_reads_empty(spark):
    # wrapped the way drivers nest causes: SQLException inside a Spark error
    error = _DriverError(_JavaError(None, _JavaError("42X05")))
    df = jdbc_io.read_or_empty(_Session(spark, error), "jdbc:example:db", "job_skills", tables.POSTINGS_SCHEMA, {})
    assert df.count() == 0 and df.columns == [f.split()[0] for f in tables.POSTINGS_SCHEMA.split(", ")]


@pytest.mark.parametrize("state", ["08001", "28000", None])
def test_other_failures_stop_the_job(spark, state):
    error = _DriverError(_JavaError(state))
    with pytest.raises(_DriverError):
        jdbc_io.read_or_empty(_Session(spark, error), "jdbc:example:db", "job_skills", tables.POSTINGS_SCHEMA, {})


def test_plain_python_errors_stop_the_job(spark):
    with pytest.raises(ValueError):
        jdbc_io.read_or_empty(_Session(spark, ValueError("bad url")), "jdbc:example:db", "t", tables.POSTINGS_SCHEMA, {})
