"""Streaming jobs. Each follows input tables that grow by files and keeps a keyed table current.

A job works off the files that have arrived, stops, and returns its table; with a `Pace` interval it
keeps following instead. Given the same `output` again, it resumes where it stopped. No row is ever
too late, so there are no watermarks, and state grows with the number of keys. `start_session`
therefore keeps it in RocksDB.
"""
