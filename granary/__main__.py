"""``python -m granary <job> <input> <output>``: run a batch job (see granary.plans.cli)."""

from granary.plans.cli import main

main()
