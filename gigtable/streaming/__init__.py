"""Incremental jobs that follow crawl files as they land, with Structured Streaming.

Every job keeps its progress in a checkpoint folder, so a stopped or failed run resumes where
it left off: files already committed are neither lost nor processed twice.
"""
