"""Structured Streaming jobs that incrementally maintain tables as updates and files arrive.

Late and duplicate records can arrive after any delay, so no job sets a watermark. Each job stores
its checkpoint alongside its tables and versions its writes by micro-batch ID, so it can safely
restart at any point.
"""
