"""Simulate a streaming job crashing after it writes a batch but before it commits."""

from pathlib import Path


def delete_last_commits(job_dir: Path) -> None:
    """Delete each query's last checkpoint commit so that an already written batch is replayed."""
    for commits_dir in job_dir.rglob("commits"):
        last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)
