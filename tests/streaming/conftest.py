import pytest
from pyspark.errors import StreamingQueryException


@pytest.fixture
def folder(tmp_path):
    """Return the checkpoint and table directory for the job under test."""
    return str(tmp_path / "job")


@pytest.fixture
def inbox(tmp_path):
    """Return the input topic directory."""
    return tmp_path / "topic"


@pytest.fixture
def drain_with_retry(monkeypatch):
    """Return a function that drains a topic, retrying after a failure injected between a batch write and its commit."""

    def drain(job, topic, failing_batch=2):
        original_write_batch, labels = job.write_batch, []

        def write_and_fail(batch_df, label):
            original_write_batch(batch_df, label)
            labels.append(label)
            if len(labels) == failing_batch:
                raise ConnectionError("broken off by the test")

        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="broken off by the test"
        ):
            patch.setattr(job, "write_batch", write_and_fail)
            job.drain(topic)
        job.drain(topic)

    return drain
