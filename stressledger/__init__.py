"""Spark pipelines that build device stress-test histories from work tickets and tester files."""
