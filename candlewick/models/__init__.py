"""Recurrent next-close models trained and applied as Spark jobs."""
