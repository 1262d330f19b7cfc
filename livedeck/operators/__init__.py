"""DataFrame-to-DataFrame operators: timelines, sessions, rounds, audits and sketches."""
