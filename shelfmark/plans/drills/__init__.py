"""Recovery drills that interrupt and restart a job to verify that it recovers on real data and storage."""
