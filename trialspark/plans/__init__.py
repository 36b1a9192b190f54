"""The registry's jobs: model build, reports, audits and checks."""
