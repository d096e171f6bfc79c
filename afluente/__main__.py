from afluente.cli import main

main()
