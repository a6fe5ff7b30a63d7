"""Table operators: feed-agnostic DataFrame transformations, written as plain functions."""
