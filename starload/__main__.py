from starload.cli import main

main()
