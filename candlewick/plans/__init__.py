"""Named jobs: each takes a session and the tables folder and returns a DataFrame."""
