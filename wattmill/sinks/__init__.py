"""Writers and stores. None of them overwrites or deletes data written by an earlier run."""
