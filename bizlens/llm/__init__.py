"""Operators that turn raw text collections into training data: licence and
personal-data scans, URL reputation, de-duplication, decontamination,
toxicity scoring, tokenisation, sharding and chat formatting."""
