"""CLI entry point. Run ``python -m keelmoss`` or pass this file to spark-submit."""

from keelmoss.cli import main

main()
