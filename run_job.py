"""The script to give to spark-submit; see ``barworks/__main__.py``."""

from barworks.__main__ import main

if __name__ == "__main__":
    main()
