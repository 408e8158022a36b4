"""An enrolment warehouse for university systems, built on Spark."""
