"""Structured Streaming scorer for arriving feed files.

- :mod:`.source`   headered CSV files from a folder, with a strict header check
- :mod:`.scoring`  dropping incomplete lines, applying the saved model, alert rows
- :mod:`.sinks`    CSV and console sinks, started from one definition
- :mod:`.job`      the whole scoring job: load artefacts once, start, wait
"""
