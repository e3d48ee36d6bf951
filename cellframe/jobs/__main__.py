from cellframe.jobs.catalog import main

main()
